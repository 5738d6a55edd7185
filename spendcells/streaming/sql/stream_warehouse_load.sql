WITH considered AS (
    SELECT * FROM stage_uploads QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at, upload_id) = 1
)
SELECT file_name, l.* EXCLUDE (upload_id)
FROM considered
JOIN typed_lines l USING (upload_id)
ANTI JOIN stage_line_violations USING (upload_id)
