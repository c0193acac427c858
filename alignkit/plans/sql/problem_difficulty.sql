-- Solve rate and difficulty band per problem.
WITH r AS (
    SELECT * FROM rollouts QUALIFY row_number() OVER (PARTITION BY rollout_id) = 1
), lab AS (
    SELECT problem_id, nullif(regexp_extract(answer, '####[\s\x0b\x1c-\x1f\x85\p{Z}]*(-?\p{Nd}+)', 1), '') AS ground_truth FROM math_problems
), s AS (
    SELECT r.*, regexp_extract(completion, '\\boxed\{([^}\n]*)\}', 1) AS boxed, lab.ground_truth,
           CASE WHEN lab.ground_truth IS NOT NULL AND regexp_extract(completion, '\\boxed\{([^}\n]*)\}', 1) = lab.ground_truth THEN 1.0 ELSE 0.0 END::DOUBLE AS reward
    FROM r LEFT JOIN lab USING (problem_id)
), p AS (
    SELECT problem_id, count(*) AS attempts, sum(reward)::BIGINT AS solved FROM s GROUP BY problem_id
)
SELECT problem_id, attempts, solved, solved / attempts AS solve_rate,
       CASE WHEN solved = 0 THEN 'unsolved' WHEN solved = attempts THEN 'saturated'
            WHEN solved / attempts < 0.25 THEN 'hard' WHEN solved / attempts < 0.75 THEN 'medium' ELSE 'easy' END AS band
FROM p
