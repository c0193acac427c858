-- Policy against reference log-probabilities by token id.
WITH r AS (
    SELECT * FROM rollouts QUALIFY row_number() OVER (PARTITION BY rollout_id) = 1
), u AS (
    SELECT run_id, rollout_id, unnest(token_ids) AS token_id, unnest(logp)::DOUBLE AS p, unnest(logp_ref)::DOUBLE AS q
    FROM r WHERE len(logp) = len(token_ids) AND len(logp_ref) = len(token_ids)
)
SELECT run_id, token_id, count(*) AS uses, count(DISTINCT rollout_id) AS rollouts, avg(p - q) AS mean_shift, sum(exp(q - p) - (q - p) - 1) AS kl_sum
FROM u WHERE token_id IS NOT NULL AND isfinite(p) AND isfinite(q) GROUP BY run_id, token_id
