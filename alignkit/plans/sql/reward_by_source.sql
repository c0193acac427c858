-- Mean reward per online run and math problem source.
WITH r AS (
    SELECT * FROM rollouts QUALIFY row_number() OVER (PARTITION BY rollout_id) = 1
), m AS (
    SELECT problem_id, source, nullif(regexp_extract(answer, '####[\s\x0b\x1c-\x1f\x85\p{Z}]*(-?\p{Nd}+)', 1), '') AS ground_truth FROM math_problems
), s AS (
    SELECT r.run_id, r.problem_id, m.source,
           CASE WHEN m.ground_truth IS NOT NULL AND regexp_extract(completion, '\\boxed\{([^}\n]*)\}', 1) = m.ground_truth THEN 1.0 ELSE 0.0 END::DOUBLE AS reward
    FROM r JOIN m USING (problem_id)
)
SELECT run_id, source, count(*) AS completions, count(DISTINCT problem_id) AS problems, avg(reward) AS mean_reward
FROM s GROUP BY run_id, source
