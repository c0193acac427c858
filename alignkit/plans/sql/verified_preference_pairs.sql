-- Rewarded against unrewarded completions of the same group.
WITH r AS (
    SELECT * FROM rollouts QUALIFY row_number() OVER (PARTITION BY rollout_id) = 1
), s AS (
    SELECT rollout_id, run_id, group_id, problem_id, question, regexp_replace(completion, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS solution,
           coalesce(regexp_extract(completion, '\\boxed\{([^}\n]*)\}', 1) = nullif(regexp_extract(answer, '####[\s\x0b\x1c-\x1f\x85\p{Z}]*(-?\p{Nd}+)', 1), ''), false) AS solved
    FROM r JOIN math_problems USING (problem_id) WHERE completion IS NOT NULL AND split = 'train'
)
SELECT a.rollout_id AS chosen_id, b.rollout_id AS rejected_id, run_id, problem_id,
       [{'role': 'system', 'content': 'You are a helpful assistant that solves problems step-by-step. Always include the final numeric answer inside \boxed{}.'},
        {'role': 'user', 'content': a.question}, {'role': 'assistant', 'content': a.solution}] AS chosen,
       [{'role': 'system', 'content': 'You are a helpful assistant that solves problems step-by-step. Always include the final numeric answer inside \boxed{}.'},
        {'role': 'user', 'content': a.question}, {'role': 'assistant', 'content': b.solution}] AS rejected
FROM s a JOIN s b USING (run_id, group_id, problem_id) WHERE a.solved AND NOT b.solved
