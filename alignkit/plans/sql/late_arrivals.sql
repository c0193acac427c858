-- Late and out-of-order rollouts per run.
WITH r AS (
    SELECT * FROM rollouts QUALIFY row_number() OVER (PARTITION BY rollout_id) = 1
), d AS (
    SELECT run_id, epoch_us(generated_at) AS g, epoch_us(logged_at) AS l, (epoch_us(logged_at) - epoch_us(generated_at)) / 1e6 AS delay FROM r
), o AS (
    SELECT *, max(g) OVER (PARTITION BY run_id ORDER BY l RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM d
)
SELECT run_id, count(*) AS rollouts, count(*) FILTER (WHERE delay > 3600) AS late,
       count(*) FILTER (WHERE delay > 3600) / count(*) AS late_share, max(delay)::DOUBLE AS max_delay_s,
       count(*) FILTER (WHERE g < prev) AS out_of_order
FROM o GROUP BY run_id
