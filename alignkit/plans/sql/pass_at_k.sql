-- Unbiased pass@k per run and problem.
WITH r AS (
    SELECT * FROM rollouts QUALIFY row_number() OVER (PARTITION BY rollout_id) = 1
), lab AS (
    SELECT problem_id, nullif(regexp_extract(answer, '####[\s\x0b\x1c-\x1f\x85\p{Z}]*(-?\p{Nd}+)', 1), '') AS ground_truth FROM math_problems
), s AS (
    SELECT r.*, regexp_extract(completion, '\\boxed\{([^}\n]*)\}', 1) AS boxed, lab.ground_truth,
           CASE WHEN lab.ground_truth IS NOT NULL AND regexp_extract(completion, '\\boxed\{([^}\n]*)\}', 1) = lab.ground_truth THEN 1.0 ELSE 0.0 END::DOUBLE AS reward
    FROM r LEFT JOIN lab USING (problem_id)
), per AS (
    SELECT run_id, problem_id, count(*) AS n, sum(reward)::BIGINT AS c FROM s GROUP BY run_id, problem_id
), ks AS (SELECT unnest([1, 4]) AS k)
SELECT run_id, problem_id, k::INTEGER AS k, n, c,
       1.0::DOUBLE - list_product(list_transform(range(k), lambda i: greatest(n - c - i, 0)::DOUBLE / (n - i))) AS pass_at_k
FROM per, ks WHERE n >= k
