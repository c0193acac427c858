-- Responses stripped of leading and trailing Unicode white space.
WITH r AS (SELECT * FROM eval_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1)
SELECT response_id, regexp_replace(response, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS stripped, regexp_replace(response, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') IS DISTINCT FROM response AS changed FROM r
