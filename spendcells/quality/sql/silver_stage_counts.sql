WITH stages (stage_no, stage) AS (
    VALUES (1, 'duplicate'), (2, 'unknown_customer'), (3, 'unparseable_amount'), (4, 'unknown_category'),
        (5, 'unparseable_date'), (6, 'accepted')
), counts AS (
    SELECT stage_no, stage, count(outcome) AS rows_removed,
        (sum(count(outcome)) OVER (ORDER BY stage_no DESC))::BIGINT AS rows_in
    FROM stages
    LEFT JOIN row_disposition ON outcome = stage
    GROUP BY stage_no, stage
)
SELECT stage_no, stage, rows_in, rows_removed, rows_in - rows_removed AS rows_out FROM counts WHERE stage_no <= 5
