-- Problems whose label is missing or likely cut short.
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
