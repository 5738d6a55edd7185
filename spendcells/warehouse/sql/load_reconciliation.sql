SELECT upload_id, file_name, count(line_no) AS actual_row_count, declared_rows AS expected_row_count,
    actual_row_count - declared_rows AS difference, difference = 0 AS row_count_matches_expected
FROM loaded_uploads
LEFT JOIN warehouse_load USING (upload_id)
GROUP BY upload_id, file_name, declared_rows
