-- Preview of the first three chat samples.
WITH c AS (SELECT * FROM chat_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1)
SELECT sample_id, substring(list_filter(messages, lambda m: lower(regexp_replace(m.role, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) = 'user')[1].content, 1, 80) || '...' AS user_prompt,
       substring(list_filter(messages, lambda m: lower(regexp_replace(m.role, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) = 'assistant')[1].content, 1, 80) || '...' AS assistant_response
FROM c ORDER BY sample_id LIMIT 3
