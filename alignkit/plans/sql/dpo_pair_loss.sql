-- DPO terms per scored pair and checkpoint.
WITH l AS (
    SELECT *, count(*) OVER (PARTITION BY pair_id, run_id, scorer, checkpoint_step) AS n_rows FROM pair_logprobs
    QUALIFY row_number() OVER (PARTITION BY pair_id, run_id, scorer, checkpoint_step ORDER BY scored_at DESC) = 1
), pol AS (
    SELECT pair_id, run_id, checkpoint_step, chosen_logp AS pc, rejected_logp AS pr FROM l WHERE scorer = 'policy'
), ref AS (
    SELECT pair_id, run_id, chosen_logp AS rc, rejected_logp AS rr FROM l WHERE scorer = 'reference'
    QUALIFY row_number() OVER (PARTITION BY pair_id, run_id ORDER BY checkpoint_step) = 1
), j AS (
    SELECT pol.*, ref.rc, ref.rr, m.beta,
           pc IS NOT NULL AND pr IS NOT NULL AND rc IS NOT NULL AND rr IS NOT NULL AND m.beta IS NOT NULL AS usable
    FROM pol LEFT JOIN ref USING (pair_id, run_id) LEFT JOIN model_runs m USING (run_id)
), t AS (
    SELECT pair_id, run_id, checkpoint_step, usable,
           CASE WHEN usable THEN beta * (pc - rc) END AS reward_chosen,
           CASE WHEN usable THEN beta * (pr - rr) END AS reward_rejected,
           CASE WHEN usable THEN beta * (pc - rc) - beta * (pr - rr) END AS margin
    FROM j
), x AS (
    SELECT *, CASE WHEN usable THEN greatest(-margin, 0) + ln(1 + exp(-abs(margin))) END AS loss,
           CASE WHEN usable THEN margin > 0 END AS win FROM t
)
SELECT pair_id, run_id, checkpoint_step, reward_chosen, reward_rejected, margin, loss, win FROM x WHERE usable
