WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY month)
        - row_number() OVER (PARTITION BY customer_id, category ORDER BY month) AS island
    FROM numbered_dominants
)
SELECT customer_id, (row_number() OVER history)::INTEGER AS spell_no, category AS dominant_category,
    min(month) AS first_month, max(month) AS last_month, count(*) AS active_months,
    sum(spend)::DECIMAL(22, 2) AS spend, lag(category) OVER history AS previous_category
FROM islands
GROUP BY customer_id, category, island
WINDOW history AS (PARTITION BY customer_id ORDER BY min(month))
