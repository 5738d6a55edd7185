WITH sent AS (
    SELECT * FROM landed_delivery
    WHERE customer_id IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY customer_id)
)
SELECT s.customer_id, s.city, s.card_type, s.age_band,
    CASE
        WHEN m.customer_id IS NULL THEN 'inserted'
        WHEN s.city IS DISTINCT FROM m.city OR s.card_type IS DISTINCT FROM m.card_type
            OR s.age_band IS DISTINCT FROM m.age_band THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM sent s
LEFT JOIN landed_customers m USING (customer_id)
UNION ALL
SELECT customer_id, city, card_type, age_band, 'absent'
FROM landed_customers
ANTI JOIN sent USING (customer_id)
WHERE customer_id IS NOT NULL
