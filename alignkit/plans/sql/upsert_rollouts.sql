-- Rollout table: one row per valid rollout id.
WITH r AS (
    SELECT * FROM rollouts QUALIFY row_number() OVER (PARTITION BY rollout_id) = 1
), v AS (
    SELECT * FROM r
    WHERE logp IS NOT NULL AND len(logp) = len(token_ids) AND logp_old IS NOT NULL AND len(logp_old) = len(token_ids)
      AND (logp_ref IS NULL OR len(logp_ref) = len(token_ids))
      AND len(list_filter(logp, lambda x: x IS NULL OR isnan(x) OR x > 0)) = 0
      AND len(list_filter(logp_old, lambda x: x IS NULL OR isnan(x) OR x > 0)) = 0
      AND (logp_ref IS NULL OR len(list_filter(logp_ref, lambda x: x IS NULL OR isnan(x) OR x > 0)) = 0)
)
SELECT rollout_id, group_id, run_id, step, problem_id, sample_idx, len(token_ids)::INTEGER AS n_tokens, finish_reason,
       logp_ref IS NOT NULL AS has_ref, generated_at, logged_at
FROM v
