-- Usable rollouts with prompt, token scores and advantage.
WITH r AS (
    SELECT * FROM rollouts QUALIFY row_number() OVER (PARTITION BY rollout_id) = 1
), s AS (
    SELECT r.*, question, CASE WHEN regexp_extract(completion, '\\boxed\{([^}\n]*)\}', 1) = nullif(regexp_extract(answer, '####[\s\x0b\x1c-\x1f\x85\p{Z}]*(-?\p{Nd}+)', 1), '') THEN 1.0 ELSE 0.0 END::DOUBLE AS reward
    FROM r LEFT JOIN math_problems USING (problem_id)
), a AS (
    SELECT s.*, (reward - avg(reward) OVER w) / (coalesce(stddev_samp(reward) OVER w, 0) + 1e-4) AS advantage
    FROM s WINDOW w AS (PARTITION BY group_id)
)
SELECT rollout_id, run_id, step, group_id,
       [{'role': 'system', 'content': 'You are a helpful assistant that solves problems step-by-step. Always include the final numeric answer inside \boxed{}.'},
        {'role': 'user', 'content': question}] AS prompt,
       token_ids, logp_old, logp_ref, reward, advantage
FROM a
WHERE question IS NOT NULL AND len(token_ids) > 0 AND len(logp_old) = len(token_ids) AND len(logp_ref) = len(token_ids)
  AND len(list_filter(list_concat(logp_old, logp_ref), lambda x: x IS NULL OR isnan(x) OR x > 0)) = 0
