SELECT customer_id, count(*) AS months_checked, count(*) FILTER (disagrees) AS months_disagreeing
FROM spend_count_disagreement
GROUP BY customer_id
HAVING months_disagreeing = 6
