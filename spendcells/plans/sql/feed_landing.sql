WITH split AS (
    SELECT *, list_transform(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS f
    FROM feed_lines
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
)
SELECT file_name, line_no, f[1] AS txn_id, f[2] AS customer_id, f[3] AS txn_date, f[4] AS merchant_id,
    f[5] AS merchant_category, f[6] AS amount, CASE WHEN len(f) <> 6 THEN line_text END AS corrupt_record
FROM split
