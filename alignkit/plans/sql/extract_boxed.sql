-- First closed box of every distinct completion.
WITH r AS (SELECT * FROM rollouts QUALIFY row_number() OVER (PARTITION BY rollout_id) = 1)
SELECT rollout_id, regexp_extract(completion, '\\boxed\{([^}\n]*)\}', 1) AS boxed FROM r
