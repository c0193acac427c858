-- Preview of the first three prompts.
SELECT problem_id, substring(question, 1, 80) || '...' AS question_preview, nullif(regexp_extract(answer, '####[\s\x0b\x1c-\x1f\x85\p{Z}]*(-?\p{Nd}+)', 1), '') AS ground_truth
FROM math_problems ORDER BY problem_id LIMIT 3
