SELECT customer_id, month, merchant_category AS category, spend, dense_rank() OVER (ORDER BY month) AS month_no
FROM gold_cells
WHERE is_dominant = 1
