-- Stale tokens and ratio gap between sampling and current policy per run and step.
WITH r AS (
    SELECT * FROM rollouts QUALIFY row_number() OVER (PARTITION BY rollout_id) = 1
), p AS (
    SELECT run_id, step, len(logp) AS n,
           coalesce(list_sum(list_transform(range(1, len(logp) + 1), lambda i: CASE WHEN logp[i] <> logp_old[i] THEN 1 ELSE 0 END)), 0) AS stale,
           list_sum(list_transform(range(1, len(logp) + 1), lambda i: abs(exp(logp[i]::DOUBLE - logp_old[i]::DOUBLE) - 1))) AS gap
    FROM r
)
SELECT run_id, step, count(*) AS rollouts, count(*) FILTER (WHERE stale > 0) AS stale_rollouts,
       sum(n)::BIGINT AS tokens, sum(stale)::BIGINT AS stale_tokens,
       CASE WHEN sum(n) > 0 THEN sum(gap) / sum(n) END AS mean_abs_ratio_gap
FROM p GROUP BY run_id, step
