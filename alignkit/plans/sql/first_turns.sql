-- First content per role and the last message.
WITH c AS (SELECT * FROM chat_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1)
SELECT sample_id, list_filter(messages, lambda m: lower(regexp_replace(m.role, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) = 'system')[1].content AS first_system, list_filter(messages, lambda m: lower(regexp_replace(m.role, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) = 'user')[1].content AS first_user,
       list_filter(messages, lambda m: lower(regexp_replace(m.role, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) = 'assistant')[1].content AS first_assistant, messages[-1].role AS last_role, messages[-1].content AS last_content
FROM c
