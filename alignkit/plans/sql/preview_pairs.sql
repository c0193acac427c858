-- Preview of the first three pairs.
WITH p AS (SELECT * FROM preference_pairs QUALIFY row_number() OVER (PARTITION BY pair_id) = 1)
SELECT pair_id, substring(list_filter(chosen, lambda m: m.role = 'assistant')[1].content, 1, 80) || '...' AS chosen_preview,
       substring(list_filter(rejected, lambda m: m.role = 'assistant')[1].content, 1, 80) || '...' AS rejected_preview
FROM p ORDER BY pair_id LIMIT 3
