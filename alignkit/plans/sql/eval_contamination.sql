-- Test problems whose normalized question appears in the train split.
WITH m AS (SELECT problem_id, split, answer, lower(regexp_replace(regexp_replace(question, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g')) AS q FROM math_problems)
SELECT t.problem_id AS test_problem_id, r.problem_id AS train_problem_id, coalesce(t.answer = r.answer, false) AS same_answer
FROM m t JOIN m r ON t.q = r.q WHERE t.split = 'test' AND r.split = 'train'
