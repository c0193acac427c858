-- Python reward function over every distinct completion: exact boxed match to the label.
WITH r AS (
    SELECT * FROM rollouts QUALIFY row_number() OVER (PARTITION BY rollout_id) = 1
), lab AS (
    SELECT problem_id, nullif(regexp_extract(answer, '####[\s\x0b\x1c-\x1f\x85\p{Z}]*(-?\p{Nd}+)', 1), '') AS ground_truth FROM math_problems
), s AS (
    SELECT r.*, CASE WHEN lab.ground_truth IS NOT NULL AND regexp_extract(completion, '\\boxed\{([^}\n]*)\}', 1) = lab.ground_truth THEN 1.0 ELSE 0.0 END::DOUBLE AS reward
    FROM r LEFT JOIN lab USING (problem_id)
)
SELECT rollout_id, run_id, problem_id, reward FROM s
