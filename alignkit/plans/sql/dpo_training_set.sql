-- Pairs split into shared prompt and continuations, with a status.
WITH p AS (SELECT * FROM preference_pairs QUALIFY row_number() OVER (PARTITION BY pair_id) = 1), n AS (
    SELECT *, CASE WHEN chosen IS NULL OR rejected IS NULL THEN NULL ELSE coalesce(
        list_position(list_transform(range(1, least(len(chosen), len(rejected)) + 1),
                      lambda i: chosen[i] IS NOT DISTINCT FROM rejected[i]), false) - 1,
        least(len(chosen), len(rejected))) END AS k
    FROM p
)
SELECT pair_id, split, chosen[1:k] AS prompt, chosen[k + 1:] AS chosen, rejected[k + 1:] AS rejected, k::INTEGER AS n_prompt,
       CASE WHEN k IS NULL THEN 'missing_side' WHEN chosen IS NOT DISTINCT FROM rejected THEN 'identical'
            WHEN k = 0 THEN 'no_prompt' WHEN len(chosen) = k OR len(rejected) = k THEN 'empty_continuation' ELSE 'ok' END AS status
FROM n
