SELECT customer_id, city, card_type, age_band, count(*) - count(row_no) AS master_copies,
    count(row_no) AS refresh_copies
FROM (SELECT * FROM landed_customers UNION ALL BY NAME SELECT * FROM landed_delivery)
GROUP BY customer_id, city, card_type, age_band
HAVING master_copies <> refresh_copies
