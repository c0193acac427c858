-- Exact-match rewards against a comparison of whole numbers and decimals by value.
WITH r AS (
    SELECT * FROM rollouts QUALIFY row_number() OVER (PARTITION BY rollout_id) = 1
), m AS (
    SELECT problem_id, nullif(regexp_extract(answer, '####[\s\x0b\x1c-\x1f\x85\p{Z}]*(-?\p{Nd}+)', 1), '') AS label,
           replace(regexp_replace(regexp_extract(answer, '####([^\n]*)', 1), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), ',', '') AS written FROM math_problems
), s AS (
    SELECT run_id, label, written, regexp_extract(completion, '\\boxed\{([^}\n]*)\}', 1) AS boxed, replace(regexp_replace(regexp_extract(completion, '\\boxed\{([^}\n]*)\}', 1), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), ',', '') AS given
    FROM r LEFT JOIN m USING (problem_id)
), j AS (
    SELECT run_id, coalesce(regexp_full_match(written, '-?[0-9]+(\.[0-9]+)?'), false) AS judged, coalesce(boxed = label, false) AS rewarded,
           coalesce(regexp_full_match(given, '-?[0-9]+(\.[0-9]+)?') AND try_cast(given AS DECIMAL(38, 9)) = try_cast(written AS DECIMAL(38, 9)), false) AS "right"
    FROM s
)
SELECT run_id, count(*) AS completions, count(*) FILTER (WHERE judged) AS judged, count(*) FILTER (WHERE judged AND rewarded) AS rewarded,
       count(*) FILTER (WHERE judged AND "right") AS "right", count(*) FILTER (WHERE judged AND "right" AND NOT rewarded) AS missed,
       count(*) FILTER (WHERE judged AND rewarded AND NOT "right") AS false_credit
FROM j GROUP BY run_id
