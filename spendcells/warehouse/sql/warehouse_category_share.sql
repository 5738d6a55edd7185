SELECT customer_id, merchant_category, avg(spend_share) AS avg_monthly_spend_share, count(*) AS months_present,
    sum(spend)::DECIMAL(22, 2) AS total_spend_across_months, sum(txns)::BIGINT AS total_txns_across_months
FROM warehouse_upsert
GROUP BY customer_id, merchant_category
