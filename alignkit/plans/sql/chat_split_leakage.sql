-- Test chat samples whose conversation also appears in train.
WITH c AS (
    SELECT * FROM chat_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1
), k AS (
    SELECT sample_id, split, list_transform(messages, lambda m: {'r': lower(regexp_replace(m.role, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')), 'c': m.content}) AS key
    FROM c WHERE len(messages) > 0
), tr AS (
    SELECT key, count(*) AS train_copies, min(sample_id) AS train_sample_id FROM k WHERE split = 'train' GROUP BY key
)
SELECT k.sample_id AS test_sample_id, tr.train_sample_id, tr.train_copies FROM k JOIN tr USING (key) WHERE k.split = 'test'
