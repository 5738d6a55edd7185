SELECT customer_id, month, merchant_category AS dominant_category, spend, spend_share::DOUBLE AS spend_share
FROM cells_with_rounded_share
QUALIFY row_number() OVER (PARTITION BY customer_id, month ORDER BY spend DESC, merchant_category) = 1
