SELECT grouping(city, card_type, age_band, merchant_category)::INTEGER AS rolled_up,
    city, card_type, age_band, merchant_category,
    count(DISTINCT customer_id) AS customers, sum(txns)::BIGINT AS txns, sum(spend)::DECIMAL(22, 2) AS spend
FROM gold_cells
GROUP BY CUBE (city, card_type, age_band, merchant_category)
HAVING count(*) > 0
