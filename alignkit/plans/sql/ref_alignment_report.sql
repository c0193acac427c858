-- Rollouts with missing or misaligned reference log-probabilities per run and step.
WITH r AS (
    SELECT * FROM rollouts QUALIFY row_number() OVER (PARTITION BY rollout_id) = 1
)
SELECT run_id, step, count(*) AS rollouts,
       count(*) FILTER (WHERE logp_ref IS NULL) AS missing_ref,
       count(*) FILTER (WHERE logp_ref IS NOT NULL AND len(logp_ref) <> coalesce(len(token_ids), 0)) AS misaligned_ref,
       count(*) FILTER (WHERE logp_ref IS NOT NULL AND len(logp_ref) = len(token_ids) AND len(token_ids) > 0) AS usable
FROM r GROUP BY run_id, step
