WITH gate AS (
    SELECT string_agg(check_name, ',' ORDER BY check_name) AS failed FROM validation_gate WHERE status = 'FAIL'
)
SELECT task_no, task, 'succeeded' AS status, NULL AS failed_checks, NULL::BIGINT AS exported_rows
FROM (VALUES (1, 'setup'), (2, 'bronze'), (3, 'silver'), (4, 'gold')) tasks (task_no, task)
UNION ALL
SELECT 5, 'validation', if(failed IS NULL, 'succeeded', 'failed'), failed, NULL FROM gate
UNION ALL
SELECT 6, 'export', if(failed IS NULL, 'succeeded', 'skipped'), NULL,
    if(failed IS NULL, (SELECT count(*) FROM gold_cells), 0)
FROM gate
