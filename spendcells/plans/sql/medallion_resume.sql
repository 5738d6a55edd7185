SELECT task_no, task, finished_in, row_total
FROM (VALUES
    (1, 'setup', 1, NULL),
    (2, 'bronze', 1, 'bronze_transactions'),
    (3, 'silver', 1, 'silver_transactions'),
    (4, 'gold', 2, 'gold_cells'),
    (5, 'validation', 2, 'validation_gate'),
    (6, 'export', 2, 'gold_export')
) tasks (task_no, task, finished_in, output_name)
LEFT JOIN medallion_run USING (output_name)
