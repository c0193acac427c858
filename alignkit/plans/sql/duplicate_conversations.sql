-- Samples holding the same conversation under different ids.
WITH c AS (SELECT * FROM chat_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1), k AS (
    SELECT sample_id, list_transform(messages, lambda m: {'r': lower(regexp_replace(m.role, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')), 'c': m.content}) AS key FROM c WHERE len(messages) > 0
), g AS (
    SELECT sample_id, min(sample_id) OVER (PARTITION BY key) AS kept_id, count(*) OVER (PARTITION BY key) AS group_size FROM k
)
SELECT * FROM g WHERE group_size >= 2
