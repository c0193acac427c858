-- Before and after probe answers side by side.
WITH b AS (
    SELECT run_id, question_id,
           arg_max(answer, (generated_at, answer_id)) FILTER (WHERE phase = 'before') AS before,
           arg_max(answer, (generated_at, answer_id)) FILTER (WHERE phase = 'after') AS after
    FROM probe_answers GROUP BY run_id, question_id
)
SELECT b.run_id, b.question_id, q.suite, q.question, b.before, b.after, b.before IS DISTINCT FROM b.after AS changed,
       coalesce(contains(b.after, 'Deep Nova'), false) AS mentions_new_name
FROM b LEFT JOIN probe_questions q USING (question_id)
