WITH months AS (
    SELECT customer_id, left(txn_date, 7) AS month, count(*) FILTER (amount < 0) AS refunds,
        sum(least(amount, 0))::DECIMAL(22, 2) AS refund_amount, sum(greatest(amount, 0))::DECIMAL(22, 2) AS gross_spend,
        sum(amount)::DECIMAL(22, 2) AS net_spend
    FROM silver_transactions
    GROUP BY ALL
), gross AS (
    SELECT customer_id, left(txn_date, 7) AS month, merchant_category AS dominant_gross
    FROM silver_transactions
    WHERE amount > 0
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY customer_id, month ORDER BY sum(amount) DESC, merchant_category) = 1
)
SELECT months.*, dominant_category AS dominant_net, dominant_gross,
    (dominant_gross <> dominant_category) IS TRUE AS flipped
FROM months
JOIN dominant_by_spend USING (customer_id, month)
LEFT JOIN gross USING (customer_id, month)
WHERE refunds > 0
