-- Least-squares slope of reward against step per run.
WITH r AS (
    SELECT * FROM rollouts QUALIFY row_number() OVER (PARTITION BY rollout_id) = 1
), lab AS (
    SELECT problem_id, nullif(regexp_extract(answer, '####[\s\x0b\x1c-\x1f\x85\p{Z}]*(-?\p{Nd}+)', 1), '') AS ground_truth FROM math_problems
), s AS (
    SELECT r.*, regexp_extract(completion, '\\boxed\{([^}\n]*)\}', 1) AS boxed, lab.ground_truth,
           CASE WHEN lab.ground_truth IS NOT NULL AND regexp_extract(completion, '\\boxed\{([^}\n]*)\}', 1) = lab.ground_truth THEN 1.0 ELSE 0.0 END::DOUBLE AS reward
    FROM r LEFT JOIN lab USING (problem_id)
)
SELECT run_id, count(*) AS points,
       CASE WHEN count(DISTINCT step) >= 2 THEN regr_slope(reward, step::DOUBLE) END AS slope,
       CASE WHEN count(DISTINCT step) >= 2 THEN regr_intercept(reward, step::DOUBLE) END AS intercept,
       avg(reward) FILTER (WHERE step < 125) AS first_half_mean,
       avg(reward) FILTER (WHERE step >= 125) AS second_half_mean
FROM s GROUP BY run_id
