-- Probe suites in order, each question text once, with its rank.
WITH o AS (
    SELECT question_id, suite, question, list_position(['general', 'identity', 'math'], suite) AS pos FROM probe_questions
), k AS (
    SELECT * FROM o WHERE pos IS NOT NULL QUALIFY row_number() OVER (PARTITION BY question ORDER BY pos, question_id) = 1
)
SELECT question_id, suite, question, (row_number() OVER (ORDER BY pos, question_id))::INTEGER AS rank FROM k
