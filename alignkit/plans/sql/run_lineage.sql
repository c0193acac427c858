-- Each run's chain of parents to its root.
WITH RECURSIVE runs AS (
    SELECT m.run_id, m.stage, m.base_model,
           CASE WHEN p.run_id IS NOT NULL THEN m.parent_run_id END AS parent
    FROM model_runs m LEFT JOIN model_runs p ON p.run_id = m.parent_run_id
), walk(run_id, head, parent, depth, path) AS (
    SELECT run_id, run_id, parent, 0, stage FROM runs
    UNION ALL
    SELECT w.run_id, r.run_id, r.parent, w.depth + 1, r.stage || '>' || w.path
    FROM walk w JOIN runs r ON r.run_id = w.parent
    WHERE w.depth < (SELECT count(*) FROM model_runs)
), ends AS (
    SELECT * FROM walk WHERE parent IS NULL
)
SELECT r.run_id, e.head AS root_run_id, e.depth::INTEGER AS depth, b.base_model AS root_base_model, e.path AS stage_path
FROM runs r LEFT JOIN ends e USING (run_id) LEFT JOIN model_runs b ON b.run_id = e.head
