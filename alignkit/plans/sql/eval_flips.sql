-- Test problems fixed or broken by training, per run.
WITH r AS (
    SELECT * FROM eval_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1
), lab AS (
    SELECT problem_id, nullif(regexp_extract(answer, '####[\s\x0b\x1c-\x1f\x85\p{Z}]*(-?\p{Nd}+)', 1), '') AS ground_truth FROM math_problems
), s AS (
    SELECT r.*, lab.ground_truth,
           CASE WHEN lab.ground_truth IS NOT NULL AND regexp_extract(response, '\\boxed\{([^}\n]*)\}', 1) = lab.ground_truth THEN 1.0 ELSE 0.0 END::DOUBLE AS reward
    FROM r JOIN lab USING (problem_id)
), p AS (
    SELECT run_id, problem_id, phase, max(reward) = 1.0 AS solved FROM s GROUP BY run_id, problem_id, phase
), b AS (
    SELECT run_id, problem_id,
           max(solved) FILTER (WHERE phase = 'before') AS before_solved,
           max(solved) FILTER (WHERE phase = 'after') AS after_solved
    FROM p GROUP BY run_id, problem_id
)
SELECT run_id, problem_id, before_solved, after_solved,
       CASE WHEN NOT before_solved AND after_solved THEN 'fixed' WHEN before_solved AND NOT after_solved THEN 'broken' ELSE 'same' END AS flip
FROM b WHERE before_solved IS NOT NULL AND after_solved IS NOT NULL
