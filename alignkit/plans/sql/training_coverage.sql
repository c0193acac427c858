-- Visits of train problems by each online run.
WITH pairs AS (
    SELECT m.run_id, p.problem_id, p.split, (SELECT count(DISTINCT group_id) FROM rollouts r WHERE r.run_id = m.run_id AND r.problem_id = p.problem_id) AS visits
    FROM model_runs m, math_problems p WHERE m.stage = 'grpo'
), v AS (
    SELECT run_id, problem_id, count(DISTINCT group_id) AS visits FROM rollouts GROUP BY run_id, problem_id
)
SELECT run_id, count(*) FILTER (WHERE split = 'train') AS train_problems, count(*) FILTER (WHERE split = 'train' AND visits = 0) AS unseen,
       count(*) FILTER (WHERE split = 'train' AND visits = 1) AS seen_once, count(*) FILTER (WHERE split = 'train' AND visits > 1) AS repeated,
       count(*) FILTER (WHERE split = 'test' AND visits > 0) AS test_sampled,
       (SELECT count(*) FROM v WHERE v.run_id = pairs.run_id AND problem_id NOT IN (SELECT problem_id FROM math_problems)) AS unknown_sampled,
       coalesce((SELECT max(visits) FROM v WHERE v.run_id = pairs.run_id), 0) AS max_visits
FROM pairs GROUP BY run_id
