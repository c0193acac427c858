-- Completion as a one-message assistant list, read back.
WITH r AS (
    SELECT * FROM rollouts QUALIFY row_number() OVER (PARTITION BY rollout_id) = 1
)
SELECT rollout_id, [{'role': 'assistant', 'content': completion}] AS completion_messages, completion AS read_back FROM r
