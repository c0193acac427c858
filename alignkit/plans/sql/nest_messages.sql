-- Message lists of the distinct samples with a non-empty list.
WITH c AS (SELECT * FROM chat_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1)
SELECT sample_id, messages FROM c WHERE len(messages) > 0
