-- Per run and step: volume, reward, flat groups, KL to reference and truncation rate.
WITH r AS (
    SELECT * FROM rollouts QUALIFY row_number() OVER (PARTITION BY rollout_id) = 1
), lab AS (
    SELECT problem_id, nullif(regexp_extract(answer, '####[\s\x0b\x1c-\x1f\x85\p{Z}]*(-?\p{Nd}+)', 1), '') AS ground_truth FROM math_problems
), s AS (
    SELECT r.*, regexp_extract(completion, '\\boxed\{([^}\n]*)\}', 1) AS boxed, lab.ground_truth,
           CASE WHEN lab.ground_truth IS NOT NULL AND regexp_extract(completion, '\\boxed\{([^}\n]*)\}', 1) = lab.ground_truth THEN 1.0 ELSE 0.0 END::DOUBLE AS reward
    FROM r LEFT JOIN lab USING (problem_id)
), k AS (
    SELECT s.*, CASE WHEN logp_ref IS NOT NULL AND len(logp_ref) = len(token_ids) THEN
        list_sum(list_transform(range(1, len(token_ids) + 1), lambda i:
            exp(logp_ref[i]::DOUBLE - logp[i]::DOUBLE) - (logp_ref[i]::DOUBLE - logp[i]::DOUBLE) - 1)) END AS kl_sum,
        CASE WHEN logp_ref IS NOT NULL AND len(logp_ref) = len(token_ids) THEN len(token_ids) END AS kl_tokens
    FROM s
), g AS (
    SELECT run_id, step, group_id, count(*) AS n, sum(reward) AS reward_sum, min(reward) = max(reward) AS flat,
           count(*) FILTER (WHERE finish_reason = 'length') AS truncated,
           sum(kl_sum) AS kl_sum, sum(kl_tokens) AS kl_tokens
    FROM k GROUP BY run_id, step, group_id
)
SELECT run_id, step, sum(n)::BIGINT AS completions, sum(reward_sum) / sum(n) AS mean_reward, count(*) AS groups,
       count(*) FILTER (WHERE flat) AS flat_groups,
       CASE WHEN sum(kl_tokens) > 0 THEN sum(kl_sum) / sum(kl_tokens) END AS mean_kl,
       sum(truncated) / sum(n) AS truncated_rate
FROM g GROUP BY run_id, step
