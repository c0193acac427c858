-- Online-training prompts: label and system-plus-user prompt for every problem.
SELECT problem_id, split, [{'role': 'system', 'content': 'You are a careful math tutor. Reason step by step, then give the final answer as a number inside \boxed{}.'}, {'role': 'user', 'content': question}] AS prompt,
       nullif(regexp_extract(answer, '####[\s\x0b\x1c-\x1f\x85\p{Z}]*(-?\p{Nd}+)', 1), '') AS ground_truth
FROM math_problems
