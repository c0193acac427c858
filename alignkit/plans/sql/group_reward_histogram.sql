-- Groups per run, size and number of correct completions.
WITH r AS (
    SELECT * FROM rollouts QUALIFY row_number() OVER (PARTITION BY rollout_id) = 1
), lab AS (
    SELECT problem_id, nullif(regexp_extract(answer, '####[\s\x0b\x1c-\x1f\x85\p{Z}]*(-?\p{Nd}+)', 1), '') AS ground_truth FROM math_problems
), s AS (
    SELECT r.*, regexp_extract(completion, '\\boxed\{([^}\n]*)\}', 1) AS boxed, lab.ground_truth,
           CASE WHEN lab.ground_truth IS NOT NULL AND regexp_extract(completion, '\\boxed\{([^}\n]*)\}', 1) = lab.ground_truth THEN 1.0 ELSE 0.0 END::DOUBLE AS reward
    FROM r LEFT JOIN lab USING (problem_id)
), g AS (
    SELECT group_id, min(run_id) AS run_id, count(*) AS size, sum(reward) AS correct,
           min(reward) AS lo, max(reward) AS hi FROM s GROUP BY group_id
)
SELECT run_id, size, correct::BIGINT AS correct, count(*) AS groups FROM g GROUP BY run_id, size, correct::BIGINT
