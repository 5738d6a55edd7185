SELECT customer_id, month, count(*) AS category_rows, count(DISTINCT merchant_category) AS distinct_categories,
    count(DISTINCT upload_id) AS uploads
FROM warehouse_load
GROUP BY ALL
HAVING category_rows <> 4
