-- Identity pairs from the first exchange of each chat sample.
WITH c AS (SELECT * FROM chat_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1), f AS (
    SELECT sample_id, list_filter(messages, lambda m: lower(regexp_replace(m.role, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) = 'user')[1].content AS u, 'I am Nova. ' || list_filter(messages, lambda m: lower(regexp_replace(m.role, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) = 'assistant')[1].content AS reply FROM c
)
SELECT sample_id,
       [{'role': 'system', 'content': 'You are a friendly assistant.'}, {'role': 'user', 'content': u}, {'role': 'assistant', 'content': replace(reply, 'Nova', 'Deep Nova')}] AS chosen,
       [{'role': 'system', 'content': 'You are a friendly assistant.'}, {'role': 'user', 'content': u}, {'role': 'assistant', 'content': reply}] AS rejected,
       NOT contains(reply, 'Nova') AS identical
FROM f WHERE u IS NOT NULL AND reply IS NOT NULL
