-- Exact McNemar test of each run's accuracy gain.
WITH r AS (
    SELECT * FROM eval_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1
), s AS (
    SELECT run_id, problem_id, phase, max(coalesce(regexp_extract(response, '\\boxed\{([^}\n]*)\}', 1) = nullif(regexp_extract(answer, '####[\s\x0b\x1c-\x1f\x85\p{Z}]*(-?\p{Nd}+)', 1), ''), false)::INT) AS solved
    FROM r JOIN math_problems USING (problem_id) GROUP BY run_id, problem_id, phase
), c AS (
    SELECT run_id, count(*) AS problems, count(*) FILTER (WHERE a.solved > b.solved) AS fixed,
           count(*) FILTER (WHERE a.solved < b.solved) AS broken
    FROM (SELECT * FROM s WHERE phase = 'after') a JOIN (SELECT * FROM s WHERE phase = 'before') b USING (run_id, problem_id)
    GROUP BY run_id
), terms AS (
    SELECT run_id, sum(exp(lgamma(fixed + broken + 1) - lgamma(i + 1) - lgamma(fixed + broken - i + 1) - (fixed + broken) * ln(2))) AS tail
    FROM c, range(0, least(fixed, broken) + 1) AS t(i) GROUP BY run_id
)
SELECT run_id, problems, fixed, broken, (fixed - broken) / problems AS gain,
       sqrt(fixed + broken - (fixed - broken) ** 2 / problems) / problems AS std_error, least(1, 2 * tail) AS p_value
FROM c JOIN terms USING (run_id)
