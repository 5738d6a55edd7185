WITH decided AS (
    SELECT *, (SELECT min(line_no) FROM stage_line_violations v WHERE v.upload_id = u.upload_id) AS bad_line,
        (SELECT count(*) FROM staged_fields f WHERE f.upload_id = u.upload_id) AS data_lines,
        CASE
            WHEN EXISTS (SELECT 1 FROM load_log l
                         WHERE l.file_name = u.file_name AND l.file_checksum = u.file_checksum
                             AND status = 'LOADED' AND table_name = 'GOLD_CUSTOMER_CATEGORY_MONTH')
                THEN 'already_loaded'
            WHEN row_number() OVER (PARTITION BY file_name, file_checksum ORDER BY uploaded_at, upload_id) > 1
                THEN 'repeat'
            WHEN upload_id IN (SELECT upload_id FROM stage_line_violations) THEN 'failed'
            ELSE 'loaded'
        END AS decision
    FROM stage_uploads u
)
SELECT upload_id, file_name, decision, if(decision = 'loaded', data_lines, 0) AS rows_loaded,
    if(decision = 'failed', bad_line, NULL) AS first_bad_line
FROM decided
