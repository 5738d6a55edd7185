WITH periods AS (
    SELECT d.customer_id, d.month, d.dominant_category, g.merchant_category, sum(g.spend) AS spend
    FROM dominant_by_spend d
    JOIN gold_cells g ON g.customer_id = d.customer_id
        AND date_diff('month', (g.month || '-01')::DATE, (d.month || '-01')::DATE) BETWEEN 0 AND 2
    GROUP BY ALL
)
SELECT customer_id, month, first(merchant_category ORDER BY spend DESC, merchant_category) AS rolling_category,
    max(spend)::DECIMAL(22, 2) AS rolling_spend, sum(spend)::DECIMAL(22, 2) AS period_spend,
    rolling_category <> dominant_category AS differs
FROM periods
GROUP BY customer_id, month, dominant_category
