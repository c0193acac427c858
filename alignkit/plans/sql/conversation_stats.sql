-- Chat sample profile per source and split.
WITH c AS (SELECT * FROM chat_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1), s AS (
    SELECT source, split, coalesce(len(messages), 0) AS n,
        coalesce(list_sum(list_transform(messages, lambda m: CASE WHEN lower(regexp_replace(m.role, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) = 'user' THEN coalesce(length(m.content), 0) ELSE 0 END)), 0) AS uc,
        coalesce(list_sum(list_transform(messages, lambda m: CASE WHEN lower(regexp_replace(m.role, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) = 'assistant' THEN coalesce(length(m.content), 0) ELSE 0 END)), 0) AS ac,
        coalesce(len(list_filter(messages, lambda m: lower(regexp_replace(m.role, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) = 'system')) > 0, false) AS sys,
        coalesce(lower(regexp_replace(messages[-1].role, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) = 'user', false) AS eou,
        coalesce(len(messages) > 0 AND len(list_filter(messages, lambda m: lower(regexp_replace(m.role, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) = 'assistant')) = 0, false) AS noa
    FROM c
)
SELECT source, split, count(*) AS samples, count(*) FILTER (WHERE n = 0) AS empty, sum(n)::BIGINT AS turns,
       sum(uc)::BIGINT AS user_chars, sum(ac)::BIGINT AS assistant_chars, count(*) FILTER (WHERE sys) AS with_system,
       count(*) FILTER (WHERE eou) AS ends_on_user, count(*) FILTER (WHERE noa) AS no_assistant
FROM s GROUP BY source, split
