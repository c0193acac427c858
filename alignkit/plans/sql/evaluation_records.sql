-- Evaluation answers with question, label and reward.
WITH r AS (
    SELECT * FROM eval_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1
), lab AS (
    SELECT problem_id, question, nullif(regexp_extract(answer, '####[\s\x0b\x1c-\x1f\x85\p{Z}]*(-?\p{Nd}+)', 1), '') AS ground_truth FROM math_problems
)
SELECT response_id, run_id, phase, problem_id, question, regexp_replace(response, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS response, ground_truth,
       CASE WHEN regexp_extract(response, '\\boxed\{([^}\n]*)\}', 1) = ground_truth THEN 1.0 ELSE 0.0 END::DOUBLE AS reward
FROM r JOIN lab USING (problem_id)
