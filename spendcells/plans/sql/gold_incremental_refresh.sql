WITH early AS (
    SELECT * FROM judged_transactions
    WHERE arrived_at < TIMESTAMP '2025-06-01'
    QUALIFY survivor_order = min(survivor_order) OVER (PARTITION BY txn_id) AND reason IS NULL
), early_cells AS (
    SELECT customer_id, left(txn_date, 7) AS month, clean_category AS merchant_category, count(*) AS txns,
        sum(clean_amount)::DECIMAL(22, 2) AS spend
    FROM early
    GROUP BY 1, 2, 3
), early_gold AS (
    SELECT *, sum(spend) OVER wallet AS customer_month_spend,
        (row_number() OVER (wallet ORDER BY spend DESC, merchant_category) = 1)::INTEGER AS is_dominant
    FROM early_cells
    WINDOW wallet AS (PARTITION BY customer_id, month)
)
SELECT customer_id, month, merchant_category,
    CASE WHEN o.txns IS NULL THEN 'insert' WHEN n.txns IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    o.txns AS old_txns, n.txns AS new_txns, o.spend AS old_spend, n.spend AS new_spend,
    o.is_dominant AS old_is_dominant, n.is_dominant AS new_is_dominant
FROM early_gold o
FULL JOIN gold_cells n USING (customer_id, month, merchant_category)
WHERE o.txns IS DISTINCT FROM n.txns OR o.spend <> n.spend OR o.is_dominant <> n.is_dominant
    OR o.customer_month_spend <> n.customer_month_spend
