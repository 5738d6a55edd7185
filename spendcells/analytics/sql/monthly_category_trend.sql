WITH totals AS (
    SELECT month, merchant_category, count(*) AS customers, sum(is_dominant)::BIGINT AS dominant_customers,
        sum(txns)::BIGINT AS txns, sum(spend)::DECIMAL(22, 2) AS spend
    FROM gold_cells
    GROUP BY ALL
)
SELECT t.*, t.spend::DOUBLE / nullif(sum(t.spend) OVER (PARTITION BY t.month), 0)::DOUBLE AS month_share,
    (t.spend - p.spend)::DECIMAL(22, 2) AS spend_change,
    (sum(t.spend) OVER (PARTITION BY t.merchant_category ORDER BY t.month))::DECIMAL(22, 2) AS cumulative_spend
FROM totals t
LEFT JOIN totals p ON p.merchant_category = t.merchant_category
    AND date_diff('month', (p.month || '-01')::DATE, (t.month || '-01')::DATE) = 1
