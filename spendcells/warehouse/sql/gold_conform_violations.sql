WITH cells AS (
    SELECT customer_id, month, merchant_category, unnest(range(1, 12)) AS place,
        unnest([customer_id, city, card_type, age_band, month, merchant_category, txns::TEXT, spend::TEXT,
            customer_month_spend::TEXT, spend_share::TEXT, is_dominant::TEXT]) AS v
    FROM cells_with_rounded_share
)
SELECT customer_id, month, merchant_category, column_name,
    CASE
        WHEN coalesce(v, 'NULL') = 'NULL' THEN 'null_value'
        WHEN length(v) > width THEN 'too_long'
        WHEN abs(try_cast(v AS DECIMAL(38, 6))) >= too_large THEN 'bad_number'
    END AS fault
FROM cells
JOIN target_columns USING (place)
WHERE fault IS NOT NULL
