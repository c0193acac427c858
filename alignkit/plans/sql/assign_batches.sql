-- Dense numbering of train samples into batches of eight, one epoch.
WITH s AS (SELECT DISTINCT sample_id FROM chat_samples WHERE split = 'train'),
n AS (SELECT sample_id, row_number() OVER (ORDER BY sample_id) - 1 AS r FROM s)
SELECT sample_id, 0 AS epoch, r AS row_number, r // 8 AS batch, (r % 8)::INTEGER AS slot FROM n
