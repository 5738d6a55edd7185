WITH months AS (
    SELECT customer_id, month, list(merchant_category ORDER BY spend DESC, merchant_category) AS categories,
        list(spend ORDER BY spend DESC) AS spends,
        sum(spend::DOUBLE ** 2) FILTER (spend > 0) / (sum(spend::DOUBLE) FILTER (spend > 0)) ** 2 AS concentration
    FROM gold_cells
    GROUP BY ALL
)
SELECT customer_id, month, categories[1] AS dominant_category, categories[2] AS runner_up,
    (spends[1] - spends[2])::DECIMAL(22, 2) AS lead_spend, concentration
FROM months
