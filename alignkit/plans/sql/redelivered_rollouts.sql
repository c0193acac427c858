-- Rollout rows, distinct rollouts and repeated rows per run and UTC logging day.
WITH c AS (
    SELECT run_id, CAST(timezone('UTC', logged_at) AS DATE) AS day, rollout_id, count(*) AS copies
    FROM rollouts GROUP BY ALL
)
SELECT run_id, day, sum(copies)::BIGINT AS rows, count(*) AS rollouts, (sum(copies) - count(*))::BIGINT AS repeated_rows
FROM c GROUP BY run_id, day
