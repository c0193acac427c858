-- Failure class of evaluation answers per run and phase.
WITH r AS (
    SELECT * FROM eval_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1
), lab AS (
    SELECT problem_id, nullif(regexp_extract(answer, '####[\s\x0b\x1c-\x1f\x85\p{Z}]*(-?\p{Nd}+)', 1), '') AS ground_truth FROM math_problems
), s AS (
    SELECT r.*, lab.ground_truth, regexp_extract(response, '\\boxed\{([^}\n]*)\}', 1) AS boxed,
           CASE WHEN lab.ground_truth IS NOT NULL AND regexp_extract(response, '\\boxed\{([^}\n]*)\}', 1) = lab.ground_truth THEN 1.0 ELSE 0.0 END::DOUBLE AS reward
    FROM r JOIN lab USING (problem_id)
), c AS (
    SELECT run_id, phase,
        CASE WHEN response IS NULL OR length(response) = 0 THEN 'null'
             WHEN ground_truth IS NULL THEN 'no_label'
             WHEN reward = 1.0 THEN 'correct'
             WHEN boxed = '' THEN 'no_box'
             WHEN regexp_replace(boxed, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') = ground_truth THEN 'spacing'
             WHEN list_contains(regexp_extract_all(response, '\\boxed\{([^}\n]*)\}', 1)[2:], ground_truth) THEN 'other_box_right'
             ELSE 'wrong' END AS class
    FROM s
), n AS (SELECT run_id, phase, class, count(*) AS responses FROM c GROUP BY run_id, phase, class)
SELECT run_id, phase, class, responses, responses / sum(responses) OVER (PARTITION BY run_id, phase) AS share FROM n
