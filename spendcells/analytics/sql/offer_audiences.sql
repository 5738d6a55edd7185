SELECT city, merchant_category,
    (row_number() OVER (PARTITION BY city, merchant_category ORDER BY sum(spend) DESC, customer_id))::INTEGER
        AS audience_rank,
    customer_id, sum(spend)::DECIMAL(22, 2) AS net_spend, sum(txns)::BIGINT AS txns
FROM gold_cells
WHERE month IN ('2025-04', '2025-05', '2025-06')
GROUP BY city, merchant_category, customer_id
HAVING net_spend > 0
QUALIFY audience_rank <= 100
