-- Generated tokens and completions per run and UTC day.
WITH r AS (
    SELECT * FROM rollouts QUALIFY row_number() OVER (PARTITION BY rollout_id) = 1
)
SELECT run_id, CAST(timezone('UTC', generated_at) AS DATE) AS day, count(*) AS completions,
       sum(len(token_ids))::BIGINT AS tokens, count(*) FILTER (WHERE finish_reason = 'length') AS truncated
FROM r GROUP BY run_id, CAST(timezone('UTC', generated_at) AS DATE)
