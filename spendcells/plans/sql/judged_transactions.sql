SELECT *, survivor_order = min(survivor_order) OVER (PARTITION BY txn_id) AS survives
FROM judged_rows
WHERE arrived_at IS NOT NULL
