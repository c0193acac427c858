-- Clipped group-relative objective with KL penalty per group.
WITH r AS (
    SELECT * FROM rollouts QUALIFY row_number() OVER (PARTITION BY rollout_id) = 1
), lab AS (
    SELECT problem_id, nullif(regexp_extract(answer, '####[\s\x0b\x1c-\x1f\x85\p{Z}]*(-?\p{Nd}+)', 1), '') AS ground_truth FROM math_problems
), s AS (
    SELECT r.*, regexp_extract(completion, '\\boxed\{([^}\n]*)\}', 1) AS boxed, lab.ground_truth,
           CASE WHEN lab.ground_truth IS NOT NULL AND regexp_extract(completion, '\\boxed\{([^}\n]*)\}', 1) = lab.ground_truth THEN 1.0 ELSE 0.0 END::DOUBLE AS reward
    FROM r LEFT JOIN lab USING (problem_id)
), a AS (
    SELECT s.*, (reward - avg(reward) OVER w) / (coalesce(stddev_samp(reward) OVER w, 0) + 1e-4) AS adv
    FROM s WINDOW w AS (PARTITION BY group_id)
), u AS (
    SELECT * FROM a WHERE len(token_ids) > 0 AND logp_ref IS NOT NULL AND len(logp_ref) = len(token_ids)
), tok AS (
    SELECT group_id, run_id, step, rollout_id, adv, i,
           exp(logp[i]::DOUBLE - logp_old[i]::DOUBLE) AS ratio,
           exp(logp_ref[i]::DOUBLE - logp[i]::DOUBLE) - (logp_ref[i]::DOUBLE - logp[i]::DOUBLE) - 1 AS kl
    FROM u, range(1, len(token_ids) + 1) AS t(i)
), v AS (
    SELECT *, least(ratio * adv, least(greatest(ratio, 0.8), 1.2) * adv) - 0.04 * kl AS value,
           (least(greatest(ratio, 0.8), 1.2) * adv < ratio * adv) AS clipped
    FROM tok
), per AS (
    SELECT group_id, rollout_id, min(run_id) AS run_id, min(step) AS step, avg(value) AS value, avg(kl) AS kl,
           count(*) FILTER (WHERE clipped) AS n_clipped, count(*) AS n
    FROM v GROUP BY group_id, rollout_id
)
SELECT group_id, min(run_id) AS run_id, min(step) AS step, avg(value) AS objective, avg(kl) AS mean_kl,
       sum(n_clipped) / sum(n) AS clipped_share
FROM per GROUP BY group_id
