-- Valid train conversations rendered with the plain chat template.
WITH c AS (SELECT * FROM chat_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1), v AS (SELECT *, CASE WHEN messages IS NULL THEN 'null_messages'
         WHEN len(messages) = 0 THEN 'empty_messages'
         WHEN len(list_filter(messages, lambda m: coalesce(lower(regexp_replace(m.role, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) NOT IN ('system', 'user', 'assistant'), true))) > 0 THEN 'unknown_role'
         WHEN len(list_filter(messages, lambda m: m.content IS NULL)) > 0 THEN 'null_content'
         WHEN len(list_filter(messages, lambda m: lower(regexp_replace(m.role, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) = 'user')) = 0 THEN 'no_user'
         WHEN len(list_filter(messages, lambda m: lower(regexp_replace(m.role, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) = 'assistant')) = 0 THEN 'no_assistant' END AS reason FROM c WHERE split = 'train')
SELECT sample_id, array_to_string(list_transform(messages, lambda m: CASE WHEN lower(regexp_replace(m.role, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) = 'system' THEN 'System: ' || coalesce(m.content, '') || chr(10) WHEN lower(regexp_replace(m.role, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) = 'user' THEN 'User: ' || coalesce(m.content, '') || chr(10) WHEN lower(regexp_replace(m.role, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) = 'assistant' THEN 'Assistant: ' || coalesce(m.content, '') || ' <|endoftext|>' ELSE '' END), '') AS text, length(array_to_string(list_transform(messages, lambda m: CASE WHEN lower(regexp_replace(m.role, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) = 'system' THEN 'System: ' || coalesce(m.content, '') || chr(10) WHEN lower(regexp_replace(m.role, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) = 'user' THEN 'User: ' || coalesce(m.content, '') || chr(10) WHEN lower(regexp_replace(m.role, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) = 'assistant' THEN 'Assistant: ' || coalesce(m.content, '') || ' <|endoftext|>' ELSE '' END), ''))::INTEGER AS n_chars FROM v WHERE reason IS NULL
