WITH cohorts AS (
    SELECT customer_id, min(month) AS first_month, arg_min(merchant_category, month) AS first_category
    FROM gold_cells
    WHERE is_dominant = 1
    GROUP BY customer_id
), sizes AS (
    SELECT first_month, first_category, count(*) AS cohort_size FROM cohorts GROUP BY ALL
)
SELECT first_month, first_category, month, count(DISTINCT customer_id) AS active_customers,
    count(*) FILTER (is_dominant = 1 AND merchant_category = first_category) AS same_category_customers,
    sum(spend)::DECIMAL(22, 2) AS net_spend, active_customers / cohort_size AS active_share
FROM gold_cells
JOIN cohorts USING (customer_id)
JOIN sizes USING (first_month, first_category)
GROUP BY first_month, first_category, month, cohort_size
