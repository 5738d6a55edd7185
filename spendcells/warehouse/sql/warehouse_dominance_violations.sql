WITH months AS (
    SELECT customer_id, month, count(*) FILTER (is_dominant = 1) AS flagged_rows,
        first(merchant_category ORDER BY spend DESC, merchant_category) AS expected_category,
        any_value(merchant_category) FILTER (is_dominant = 1) AS flagged
    FROM warehouse_load
    GROUP BY ALL
)
SELECT * EXCLUDE (flagged),
    CASE flagged_rows WHEN 0 THEN 'none_flagged' WHEN 1 THEN 'wrong_category' ELSE 'several_flagged' END AS problem
FROM months
WHERE flagged_rows <> 1 OR flagged <> expected_category
