-- Drift of the policy's pair scores from the reference.
WITH l AS (
    SELECT * FROM pair_logprobs
    QUALIFY row_number() OVER (PARTITION BY pair_id, run_id, scorer, checkpoint_step ORDER BY scored_at DESC) = 1
), ref AS (
    SELECT pair_id, run_id, chosen_logp AS rc, rejected_logp AS rr FROM l WHERE scorer = 'reference'
    QUALIFY row_number() OVER (PARTITION BY pair_id, run_id ORDER BY scored_at DESC) = 1
), d AS (
    SELECT run_id, checkpoint_step, chosen_logp - rc AS c, rejected_logp - rr AS r, chosen_tokens AS ct, rejected_tokens AS rt,
           chosen_logp - rc IS NOT NULL AND rejected_logp - rr IS NOT NULL AS ok
    FROM l LEFT JOIN ref USING (pair_id, run_id) WHERE scorer = 'policy'
)
SELECT run_id, checkpoint_step, count(*) FILTER (WHERE ok) AS pairs,
       avg(c) FILTER (WHERE ok) AS chosen_drift, avg(r) FILTER (WHERE ok) AS rejected_drift,
       avg(abs(c)) FILTER (WHERE ok) AS chosen_abs_drift, avg(abs(r)) FILTER (WHERE ok) AS rejected_abs_drift,
       sum(c) FILTER (WHERE ok) / nullif(sum(ct) FILTER (WHERE ok), 0) AS chosen_token_drift,
       sum(r) FILTER (WHERE ok) / nullif(sum(rt) FILTER (WHERE ok), 0) AS rejected_token_drift,
       count(*) FILTER (WHERE ok AND c < 0) AS chosen_fell, count(*) FILTER (WHERE ok AND c < 0 AND r < 0) AS both_fell
FROM d GROUP BY run_id, checkpoint_step
