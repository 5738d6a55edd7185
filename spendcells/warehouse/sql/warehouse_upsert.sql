SELECT w.* EXCLUDE (upload_id, line_no), upload_id
FROM warehouse_load w
JOIN stage_uploads USING (upload_id)
QUALIFY rank() OVER (PARTITION BY customer_id, month ORDER BY uploaded_at DESC, upload_id DESC) = 1
    AND line_no = max(line_no) OVER (PARTITION BY upload_id, customer_id, month, merchant_category)
