-- Latest score per pair, run, scorer and checkpoint.
WITH l AS (
    SELECT *, count(*) OVER (PARTITION BY pair_id, run_id, scorer, checkpoint_step) AS n_rows FROM pair_logprobs
    QUALIFY row_number() OVER (PARTITION BY pair_id, run_id, scorer, checkpoint_step ORDER BY scored_at DESC) = 1
)
SELECT pair_id, run_id, scorer, checkpoint_step, chosen_logp, rejected_logp, scored_at, n_rows - 1 AS rescored FROM l
