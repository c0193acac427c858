-- Train problems with their status for the next online round.
WITH suspect AS (
    WITH m AS (
        SELECT problem_id, split, answer, nullif(regexp_extract(answer, '####[\s\x0b\x1c-\x1f\x85\p{Z}]*(-?\p{Nd}+)', 1), '') AS ground_truth,
               regexp_extract(answer, '####[\s\x0b\x1c-\x1f\x85\p{Z}]*-?\p{Nd}+([.,]\p{Nd})?', 1) <> '' AS cut,
               len(regexp_extract_all(answer, '####')) > 1 AS repeated
        FROM math_problems
    )
    SELECT problem_id, split, ground_truth, reason FROM (
        SELECT *, CASE WHEN answer IS NULL THEN 'no_answer' WHEN ground_truth IS NULL THEN 'no_label'
                       WHEN cut THEN 'cut' WHEN repeated THEN 'repeated' END AS reason FROM m
    ) WHERE reason IS NOT NULL
), leaked AS (
    WITH m AS (SELECT problem_id, split, answer, lower(regexp_replace(regexp_replace(question, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g')) AS q FROM math_problems)
    SELECT t.problem_id AS test_problem_id, r.problem_id AS train_problem_id, coalesce(t.answer = r.answer, false) AS same_answer
    FROM m t JOIN m r ON t.q = r.q WHERE t.split = 'test' AND r.split = 'train'
), r AS (
    SELECT * FROM rollouts QUALIFY row_number() OVER (PARTITION BY rollout_id) = 1
), tried AS (
    SELECT problem_id, count(*) AS attempts, avg(coalesce(regexp_extract(completion, '\\boxed\{([^}\n]*)\}', 1) = nullif(regexp_extract(answer, '####[\s\x0b\x1c-\x1f\x85\p{Z}]*(-?\p{Nd}+)', 1), ''), false)::INT) AS solve_rate
    FROM r JOIN math_problems USING (problem_id) GROUP BY problem_id
)
SELECT problem_id, CASE WHEN problem_id IN (SELECT train_problem_id FROM leaked) THEN 'leaked'
                        WHEN problem_id IN (SELECT problem_id FROM suspect) THEN 'label'
                        WHEN solve_rate = 0 THEN 'unsolved' WHEN solve_rate = 1 THEN 'saturated' ELSE 'next' END AS status,
       coalesce(attempts, 0) AS attempts, solve_rate,
       [{'role': 'system', 'content': 'You are a helpful assistant that solves problems step-by-step. Always include the final numeric answer inside \boxed{}.'},
        {'role': 'user', 'content': question}] AS prompt, nullif(regexp_extract(answer, '####[\s\x0b\x1c-\x1f\x85\p{Z}]*(-?\p{Nd}+)', 1), '') AS ground_truth
FROM math_problems LEFT JOIN tried USING (problem_id) WHERE split = 'train'
