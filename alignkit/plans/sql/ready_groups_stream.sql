-- Sampling groups whose slots were all filled within two days.
WITH r AS (
    SELECT * FROM rollouts QUALIFY row_number() OVER (PARTITION BY rollout_id) = 1
), slots AS (
    SELECT r.*, num_generations FROM r JOIN model_runs USING (run_id) WHERE sample_idx >= 0 AND sample_idx < num_generations
    QUALIFY row_number() OVER (PARTITION BY run_id, group_id, sample_idx ORDER BY logged_at, rollout_id) = 1
), ready AS (
    SELECT run_id, group_id, max(logged_at) AS ready_at FROM slots GROUP BY run_id, group_id
    HAVING count(*) = min(num_generations) AND max(logged_at) <= min(logged_at) + INTERVAL 2 DAY
), s AS (
    SELECT slots.*, ready_at, coalesce(regexp_extract(completion, '\\boxed\{([^}\n]*)\}', 1) = nullif(regexp_extract(answer, '####[\s\x0b\x1c-\x1f\x85\p{Z}]*(-?\p{Nd}+)', 1), ''), false)::INT::DOUBLE AS reward
    FROM slots JOIN ready USING (run_id, group_id) LEFT JOIN math_problems USING (problem_id)
)
SELECT rollout_id, run_id, group_id, sample_idx, reward,
       (reward - avg(reward) OVER w) / (coalesce(stddev_samp(reward) OVER w, 0) + 1e-4) AS advantage, ready_at
FROM s WINDOW w AS (PARTITION BY run_id, group_id)
