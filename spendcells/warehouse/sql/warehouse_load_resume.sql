SELECT upload_id, count(line_no) AS table_rows, coalesce(sum(spend), 0)::DECIMAL(22, 2) AS net_spend,
    1::BIGINT AS loaded_entries
FROM loaded_uploads
LEFT JOIN warehouse_load USING (upload_id)
GROUP BY upload_id
