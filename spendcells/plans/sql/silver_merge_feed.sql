WITH rebuilt AS (
    SELECT txn_id, customer_id, txn_date, merchant_id, clean_category AS merchant_category,
        r.merchant_category AS merchant_category_raw, clean_amount AS amount
    FROM judged_rows r
    QUALIFY survivor_order = min(survivor_order) OVER (PARTITION BY txn_id) AND reason IS NULL
)
SELECT *,
    if(EXISTS (SELECT 1 FROM silver_transactions s WHERE s.txn_id IS NOT DISTINCT FROM fresh.txn_id),
        'update', 'insert') AS change_type
FROM (SELECT * FROM rebuilt EXCEPT SELECT * FROM silver_transactions) fresh
UNION ALL
SELECT s.*, 'delete'
FROM silver_transactions s
ANTI JOIN rebuilt r ON s.txn_id IS NOT DISTINCT FROM r.txn_id
