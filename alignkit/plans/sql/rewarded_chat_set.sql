-- Distinct rewarded solutions of train problems as chat samples.
WITH r AS (
    SELECT * FROM rollouts QUALIFY row_number() OVER (PARTITION BY rollout_id) = 1
), s AS (
    SELECT rollout_id, problem_id, question, regexp_replace(completion, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS solution
    FROM r JOIN math_problems USING (problem_id)
    WHERE finish_reason = 'stop' AND split = 'train' AND regexp_extract(completion, '\\boxed\{([^}\n]*)\}', 1) = nullif(regexp_extract(answer, '####[\s\x0b\x1c-\x1f\x85\p{Z}]*(-?\p{Nd}+)', 1), '')
)
SELECT min(rollout_id) AS rollout_id, problem_id,
       [{'role': 'system', 'content': 'You are a helpful assistant that solves problems step-by-step. Always include the final numeric answer inside \boxed{}.'},
        {'role': 'user', 'content': question}, {'role': 'assistant', 'content': solution}] AS messages, count(*) AS times
FROM s GROUP BY problem_id, question, solution
