SELECT customer_id, merchant_category, sum(spend)::DECIMAL(22, 2) AS category_spend,
    sum(customer_month_spend)::DECIMAL(22, 2) AS present_months_spend,
    sum(spend)::DOUBLE / nullif(sum(customer_month_spend), 0)::DOUBLE AS pooled_share,
    sum(spend)::DOUBLE / nullif(sum(sum(spend)) OVER (PARTITION BY customer_id), 0)::DOUBLE AS wallet_share
FROM gold_cells
GROUP BY customer_id, merchant_category
