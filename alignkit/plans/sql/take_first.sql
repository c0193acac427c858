-- The first ten train problems in id order.
SELECT problem_id, split, question, answer FROM math_problems WHERE split = 'train' ORDER BY problem_id LIMIT 10
