-- The train split of the chat samples.
SELECT sample_id, split, source, messages, ingested_at FROM chat_samples WHERE split = 'train'
