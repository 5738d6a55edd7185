SELECT customer_id,
    max(category) FILTER (month_no = 1) AS month_1,
    max(category) FILTER (month_no = 2) AS month_2,
    max(category) FILTER (month_no = 3) AS month_3,
    max(category) FILTER (month_no = 4) AS month_4,
    max(category) FILTER (month_no = 5) AS month_5,
    max(category) FILTER (month_no = 6) AS month_6
FROM numbered_dominants
GROUP BY customer_id
