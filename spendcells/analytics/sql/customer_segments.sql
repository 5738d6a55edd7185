WITH by_category AS (
    SELECT customer_id, merchant_category, sum(txns) AS visits, sum(spend) AS spend FROM gold_cells GROUP BY ALL
), totals AS (
    SELECT customer_id, sum(visits) AS all_visits, sum(spend) AS all_spend,
        first(merchant_category ORDER BY spend DESC, merchant_category) AS spend_segment,
        first(merchant_category ORDER BY visits DESC, merchant_category) AS visit_segment
    FROM by_category
    GROUP BY customer_id
), histories AS (
    SELECT customer_id, count(*) AS months, count(DISTINCT category) AS leaders FROM numbered_dominants GROUP BY ALL
)
SELECT customer_id, coalesce(months, 0) AS active_months, coalesce(all_visits, 0)::BIGINT AS txns,
    coalesce(all_spend, 0)::DECIMAL(22, 2) AS net_spend, spend_segment, visit_segment,
    CASE
        WHEN months IS NULL THEN 'inactive'
        WHEN customer_id IN (SELECT customer_id FROM switchers_first_last) THEN 'switcher'
        WHEN customer_id IN (SELECT customer_id FROM always_disagreeing_customers) THEN 'split'
        WHEN leaders = 1 THEN 'loyal'
        ELSE 'mixed'
    END AS behaviour
FROM card_customers
LEFT JOIN totals USING (customer_id)
LEFT JOIN histories USING (customer_id)
