SELECT left(txn_date, 7) AS month, merchant_category,
    (row_number() OVER (PARTITION BY month, merchant_category ORDER BY sum(amount) DESC, merchant_id))::INTEGER
        AS merchant_rank,
    merchant_id, sum(amount)::DECIMAL(22, 2) AS spend, count(*) AS txns, count(DISTINCT customer_id) AS customers
FROM silver_transactions
WHERE merchant_id IS NOT NULL
GROUP BY month, merchant_category, merchant_id
QUALIFY merchant_rank <= 10
