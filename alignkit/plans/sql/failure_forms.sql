-- Failure class of each completion, counted per run.
WITH r AS (
    SELECT * FROM rollouts QUALIFY row_number() OVER (PARTITION BY rollout_id) = 1
), lab AS (
    SELECT problem_id, nullif(regexp_extract(answer, '####[\s\x0b\x1c-\x1f\x85\p{Z}]*(-?\p{Nd}+)', 1), '') AS ground_truth FROM math_problems
), s AS (
    SELECT r.*, regexp_extract(completion, '\\boxed\{([^}\n]*)\}', 1) AS boxed, lab.ground_truth,
           CASE WHEN lab.ground_truth IS NOT NULL AND regexp_extract(completion, '\\boxed\{([^}\n]*)\}', 1) = lab.ground_truth THEN 1.0 ELSE 0.0 END::DOUBLE AS reward
    FROM r LEFT JOIN lab USING (problem_id)
), c AS (
    SELECT run_id,
        CASE WHEN completion IS NULL OR length(completion) = 0 THEN 'null'
             WHEN ground_truth IS NULL THEN 'no_label'
             WHEN reward = 1.0 THEN 'correct'
             WHEN finish_reason = 'length' THEN 'truncated'
             WHEN boxed = '' THEN 'no_box'
             WHEN regexp_replace(boxed, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') = ground_truth THEN 'spacing'
             WHEN list_contains(regexp_extract_all(completion, '\\boxed\{([^}\n]*)\}', 1)[2:], ground_truth) THEN 'other_box_right'
             ELSE 'wrong' END AS class
    FROM s
), n AS (SELECT run_id, class, count(*) AS completions FROM c GROUP BY run_id, class)
SELECT run_id, class, completions, completions / sum(completions) OVER (PARTITION BY run_id) AS share FROM n
