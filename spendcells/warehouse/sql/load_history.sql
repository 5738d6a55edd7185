SELECT load_id, file_name, last_load_time, row_count, row_parsed, status,
    row_number() OVER (ORDER BY last_load_time DESC, load_id DESC) AS recency_rank
FROM load_log
WHERE table_name = 'GOLD_CUSTOMER_CATEGORY_MONTH'
    AND last_load_time BETWEEN TIMESTAMP '2025-06-24' AND TIMESTAMP '2025-07-01'
