WITH lines AS (
    SELECT l.*, d.line_no IS NOT NULL AS is_data, d.corrupt_record,
        EXISTS (SELECT 1 FROM card_txns t WHERE t.txn_id = d.txn_id) AS is_known
    FROM feed_lines l
    LEFT JOIN feed_landing d USING (file_name, line_no)
)
SELECT file_name,
    bool_or(line_no = 1 AND lower(regexp_replace(line_text, '^\x{FEFF}', ''))
        = 'txn_id,customer_id,txn_date,merchant_id,merchant_category,amount') AS header_ok,
    count(*) FILTER (is_data) AS data_rows,
    count(corrupt_record) AS malformed_rows,
    data_rows - count(DISTINCT line_text) FILTER (is_data) AS repeated_rows,
    count(*) FILTER (is_known AND corrupt_record IS NULL) AS resent_rows
FROM lines
GROUP BY file_name
