-- Problems per split and how many carry a label.
SELECT split, count(*) AS problems, count(nullif(regexp_extract(answer, '####[\s\x0b\x1c-\x1f\x85\p{Z}]*(-?\p{Nd}+)', 1), '')) AS labelled FROM math_problems GROUP BY split
