SELECT * REPLACE (spend::DECIMAL(14, 2) AS spend, customer_month_spend::DECIMAL(14, 2) AS customer_month_spend,
    spend_share::DECIMAL(9, 6) AS spend_share)
FROM cells_with_rounded_share
ANTI JOIN gold_conform_violations USING (customer_id, month, merchant_category)
