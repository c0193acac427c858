-- Group size and sample slots against the run's group size.
WITH r AS (
    SELECT * FROM rollouts QUALIFY row_number() OVER (PARTITION BY rollout_id) = 1
), g AS (
    SELECT group_id, min(run_id) AS run_id, min(step) AS step, min(problem_id) AS problem_id, count(*) AS size,
           count(DISTINCT run_id) > 1 OR count(DISTINCT step) > 1 OR count(DISTINCT problem_id) > 1 AS mixed,
           min(sample_idx) AS lo, max(sample_idx) AS hi, count(DISTINCT sample_idx) AS slots
    FROM r GROUP BY group_id
)
SELECT g.group_id, g.run_id, g.step, g.problem_id, g.size, m.num_generations AS expected,
       CASE WHEN mixed THEN 'mixed' WHEN size < m.num_generations THEN 'short' WHEN size > m.num_generations THEN 'long'
            WHEN lo <> 0 OR hi <> size - 1 OR slots <> size THEN 'gap' ELSE 'ok' END AS status
FROM g LEFT JOIN model_runs m USING (run_id)
