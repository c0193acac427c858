-- Distinct generations that all runs need, with the needs each serves.
WITH models AS (
    SELECT run_id, stage, max_new_tokens, coalesce('run:' || parent_run_id, base_model) AS model FROM model_runs
    UNION ALL
    SELECT run_id, stage, max_new_tokens, 'run:' || run_id FROM model_runs
), needs AS (
    SELECT model, max_new_tokens,
           CASE WHEN stage <> 'sft' AND length(system_prompt) > 0 THEN 'System: ' || system_prompt || chr(10) ELSE '' END
           || 'User: ' || question || chr(10) AS text
    FROM models, probe_questions
    UNION ALL
    SELECT model, max_new_tokens,
           'System: You are a helpful assistant that solves problems step-by-step. Always include the final numeric answer inside \boxed{}.'
           || chr(10) || 'User: ' || question || chr(10)
    FROM models, math_problems WHERE stage = 'grpo' AND split = 'test'
)
SELECT model, text, max_new_tokens, count(*) AS uses FROM needs GROUP BY model, text, max_new_tokens
