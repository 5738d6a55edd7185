WITH customers AS (
    SELECT customer_id, (max(max(txn_date::DATE)) OVER () - max(txn_date::DATE))::INTEGER AS recency_days,
        count(*) AS txns, sum(amount)::DECIMAL(22, 2) AS net_spend
    FROM silver_transactions
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY txns) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY net_spend) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM customers
