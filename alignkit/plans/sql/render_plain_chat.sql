-- Every distinct chat sample rendered with the plain template.
WITH c AS (SELECT * FROM chat_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1)
SELECT sample_id, array_to_string(list_transform(messages, lambda m: CASE WHEN lower(regexp_replace(m.role, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) = 'system' THEN 'System: ' || coalesce(m.content, '') || chr(10) WHEN lower(regexp_replace(m.role, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) = 'user' THEN 'User: ' || coalesce(m.content, '') || chr(10) WHEN lower(regexp_replace(m.role, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) = 'assistant' THEN 'Assistant: ' || coalesce(m.content, '') || ' <|endoftext|>' ELSE '' END), '') AS text FROM c
