-- Token sequences padded to the longest of each batch of eight, with a mask.
WITH r AS (
    SELECT * FROM rollouts QUALIFY row_number() OVER (PARTITION BY rollout_id) = 1
), n AS (
    SELECT rollout_id, token_ids, (row_number() OVER (ORDER BY rollout_id) - 1) // 8 AS batch FROM r
), w AS (
    SELECT *, max(len(token_ids)) OVER (PARTITION BY batch) AS width FROM n
)
SELECT rollout_id, batch, width::INTEGER AS width,
       list_concat(token_ids, list_transform(range(width - len(token_ids)), lambda i: 50256)) AS input_ids,
       list_concat(list_transform(range(len(token_ids)), lambda i: 1), list_transform(range(width - len(token_ids)), lambda i: 0)) AS mask,
       (width - len(token_ids))::INTEGER AS pad
FROM w
