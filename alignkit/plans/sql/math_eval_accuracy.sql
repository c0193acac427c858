-- Exact-match accuracy per run and phase.
WITH r AS (
    SELECT * FROM eval_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1
), lab AS (
    SELECT problem_id, nullif(regexp_extract(answer, '####[\s\x0b\x1c-\x1f\x85\p{Z}]*(-?\p{Nd}+)', 1), '') AS ground_truth FROM math_problems
), s AS (
    SELECT r.*, lab.ground_truth,
           CASE WHEN lab.ground_truth IS NOT NULL AND regexp_extract(response, '\\boxed\{([^}\n]*)\}', 1) = lab.ground_truth THEN 1.0 ELSE 0.0 END::DOUBLE AS reward
    FROM r JOIN lab USING (problem_id)
), a AS (
    SELECT run_id, phase, sum(reward)::BIGINT AS correct, count(*) AS total FROM s GROUP BY run_id, phase
)
SELECT run_id, phase, correct, total, correct / total AS accuracy, printf('%.2f', round_even(correct / total * 100, 2)) || '%' AS pct FROM a
