-- Solved, lost to format or wrong, before and after training.
WITH r AS (
    SELECT * FROM eval_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1
), s AS (
    SELECT run_id, problem_id, phase, regexp_extract(response, '\\boxed\{([^}\n]*)\}', 1) = nullif(regexp_extract(answer, '####[\s\x0b\x1c-\x1f\x85\p{Z}]*(-?\p{Nd}+)', 1), '') AS solved,
           replace(regexp_replace(regexp_extract(answer, '####([^\n]*)', 1), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), ',', '') AS written,
           replace(regexp_extract_all(response, '-?[0-9](?:[0-9.,]*[0-9])?')[-1], ',', '') AS given
    FROM r JOIN math_problems USING (problem_id)
), b AS (
    SELECT run_id, problem_id, phase, max(CASE WHEN solved THEN 2
        WHEN regexp_full_match(written, '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(given, '-?[0-9]+(\.[0-9]+)?')
             AND try_cast(given AS DECIMAL(38, 9)) = try_cast(written AS DECIMAL(38, 9)) THEN 1 ELSE 0 END) AS state
    FROM s GROUP BY run_id, problem_id, phase
)
SELECT run_id, ['wrong', 'format', 'solved'][x.state + 1] AS before, ['wrong', 'format', 'solved'][y.state + 1] AS after, count(*) AS problems
FROM (SELECT * FROM b WHERE phase = 'before') x JOIN (SELECT * FROM b WHERE phase = 'after') y USING (run_id, problem_id)
GROUP BY run_id, x.state, y.state
