-- Token-weighted mean negative log-likelihood per run and step.
WITH r AS (
    SELECT * FROM rollouts QUALIFY row_number() OVER (PARTITION BY rollout_id) = 1
)
SELECT run_id, step, sum(len(logp))::BIGINT AS tokens,
       CASE WHEN sum(len(logp)) > 0 THEN -sum(coalesce(list_sum(list_transform(logp, lambda x: x::DOUBLE)), 0)) / sum(len(logp)) END AS nll
FROM r GROUP BY run_id, step
