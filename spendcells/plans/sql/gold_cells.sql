WITH cells AS (
    SELECT customer_id, left(txn_date, 7) AS month, merchant_category, count(*) AS txns,
        sum(amount)::DECIMAL(22, 2) AS spend
    FROM silver_transactions
    GROUP BY ALL
)
SELECT customer_id, city, card_type, age_band, month, merchant_category, txns, spend,
    (sum(spend) OVER wallet)::DECIMAL(22, 2) AS customer_month_spend,
    (spend * 100)::DOUBLE / nullif(customer_month_spend * 100, 0)::DOUBLE AS spend_share,
    (row_number() OVER (wallet ORDER BY spend DESC, merchant_category) = 1)::INTEGER AS is_dominant
FROM cells
JOIN landed_customers USING (customer_id)
WINDOW wallet AS (PARTITION BY customer_id, month)
