-- Most frequent non-empty boxed answer per group, ties to the smallest text.
WITH r AS (
    SELECT * FROM rollouts QUALIFY row_number() OVER (PARTITION BY rollout_id) = 1
), lab AS (
    SELECT problem_id, nullif(regexp_extract(answer, '####[\s\x0b\x1c-\x1f\x85\p{Z}]*(-?\p{Nd}+)', 1), '') AS ground_truth FROM math_problems
), s AS (
    SELECT r.*, regexp_extract(completion, '\\boxed\{([^}\n]*)\}', 1) AS boxed, lab.ground_truth,
           CASE WHEN lab.ground_truth IS NOT NULL AND regexp_extract(completion, '\\boxed\{([^}\n]*)\}', 1) = lab.ground_truth THEN 1.0 ELSE 0.0 END::DOUBLE AS reward
    FROM r LEFT JOIN lab USING (problem_id)
), g AS (
    SELECT group_id, min(run_id) AS run_id, min(problem_id) AS problem_id FROM s GROUP BY group_id
), v AS (
    SELECT group_id, boxed, count(*) AS votes FROM s WHERE boxed <> '' GROUP BY group_id, boxed
), best AS (
    SELECT group_id, boxed AS vote, votes FROM v
    QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY votes DESC, boxed COLLATE "C" ASC) = 1
), labels AS (
    SELECT problem_id, nullif(regexp_extract(answer, '####[\s\x0b\x1c-\x1f\x85\p{Z}]*(-?\p{Nd}+)', 1), '') AS ground_truth FROM math_problems
)
SELECT g.group_id, g.run_id, g.problem_id, best.vote, coalesce(best.votes, 0)::BIGINT AS votes,
       coalesce(best.vote = labels.ground_truth, false) AS correct
FROM g LEFT JOIN best USING (group_id) LEFT JOIN labels ON labels.problem_id = g.problem_id
