SELECT upload_id, line_no, fields[1] AS customer_id, fields[2] AS city, fields[3] AS card_type, fields[4] AS age_band,
    fields[5] AS month, fields[6] AS merchant_category,
    try_cast(round(try_cast(fields[7] AS DECIMAL(36, 18))) AS BIGINT) AS txns,
    try_cast(try_cast(fields[8] AS DECIMAL(36, 18)) AS DECIMAL(14, 2)) AS spend,
    try_cast(try_cast(fields[9] AS DECIMAL(36, 18)) AS DECIMAL(14, 2)) AS customer_month_spend,
    try_cast(try_cast(fields[10] AS DECIMAL(36, 18)) AS DECIMAL(9, 6)) AS spend_share,
    try_cast(round(try_cast(fields[11] AS DECIMAL(36, 18))) AS INTEGER) AS is_dominant
FROM staged_fields
