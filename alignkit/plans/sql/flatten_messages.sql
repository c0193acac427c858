-- One row per message of each distinct sample.
WITH c AS (SELECT * FROM chat_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1)
SELECT sample_id, (i - 1)::INTEGER AS turn, messages[i].role AS role, messages[i].content AS content
FROM c, range(1, len(messages) + 1) AS t(i) WHERE messages IS NOT NULL
