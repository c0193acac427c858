-- Requests of all runs with their stored answers, and the answer where all stored ones agree.
WITH models AS (
    SELECT run_id, 'before' AS phase, stage, max_new_tokens, coalesce('run:' || parent_run_id, base_model) AS model FROM model_runs
    UNION ALL
    SELECT run_id, 'after', stage, max_new_tokens, 'run:' || run_id FROM model_runs
), probe_needs AS (
    SELECT run_id, phase, question_id, model, max_new_tokens,
           CASE WHEN stage <> 'sft' AND length(system_prompt) > 0 THEN 'System: ' || system_prompt || chr(10) ELSE '' END
           || 'User: ' || question || chr(10) AS text
    FROM models, probe_questions
), math_needs AS (
    SELECT run_id, phase, problem_id, split, model, max_new_tokens,
           'System: You are a helpful assistant that solves problems step-by-step. Always include the final numeric answer inside \boxed{}.'
           || chr(10) || 'User: ' || question || chr(10) AS text
    FROM models, math_problems WHERE stage = 'grpo'
), requests AS (
    SELECT model, text, max_new_tokens FROM probe_needs
    UNION
    SELECT model, text, max_new_tokens FROM math_needs WHERE split = 'test'
), stored AS (
    SELECT model, text, max_new_tokens, answer AS response FROM probe_answers JOIN probe_needs USING (run_id, phase, question_id)
    UNION ALL
    SELECT model, text, max_new_tokens, response
    FROM (SELECT * FROM eval_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1) JOIN math_needs USING (run_id, phase, problem_id)
), known AS (
    SELECT model, text, max_new_tokens, count(*) AS answers, count(DISTINCT stripped) AS variants, min(stripped) AS response
    FROM (SELECT *, regexp_replace(response, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS stripped FROM stored)
    WHERE response IS NOT NULL GROUP BY model, text, max_new_tokens
)
SELECT model, text, max_new_tokens, coalesce(answers, 0) AS answers, coalesce(variants, 0) AS variants,
       CASE WHEN variants = 1 THEN response END AS response
FROM requests LEFT JOIN known USING (model, text, max_new_tokens)
