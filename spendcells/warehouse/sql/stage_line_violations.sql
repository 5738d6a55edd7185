WITH cells AS (
    SELECT upload_id, line_no, unnest(fields) AS v, generate_subscripts(fields, 1) AS place
    FROM staged_fields
    WHERE len(fields) = 11
), judged AS (
    SELECT *,
        CASE
            WHEN v IN ('', 'NULL') THEN 'null_value'
            WHEN width IS NOT NULL THEN if(length(v) > width, 'too_long', NULL)
            WHEN (regexp_full_match(v, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND abs(try_cast(v AS DECIMAL(36, 18))) < too_large - half_step) IS NOT TRUE THEN 'bad_number'
        END AS fault
    FROM cells
    JOIN target_columns USING (place)
)
SELECT upload_id, line_no, arg_min(column_name, place) AS column_name, arg_min(fault, place) AS fault
FROM judged
WHERE judged.fault IS NOT NULL
GROUP BY upload_id, line_no
UNION ALL
SELECT upload_id, line_no, NULL, 'field_count' FROM staged_fields WHERE len(fields) <> 11
