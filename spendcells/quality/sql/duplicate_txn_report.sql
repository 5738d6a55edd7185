SELECT txn_id, count(*) - 1 AS extra_rows,
    count(DISTINCT [customer_id, txn_date, merchant_id, merchant_category, amount]) AS versions,
    nullif(concat_ws(',',
        if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
        if(count(DISTINCT [txn_date]) > 1, 'txn_date', NULL),
        if(count(DISTINCT [merchant_id]) > 1, 'merchant_id', NULL),
        if(count(DISTINCT [merchant_category]) > 1, 'merchant_category', NULL),
        if(count(DISTINCT [amount]) > 1, 'amount', NULL)), '') AS differing_columns,
    min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM landed_transactions
GROUP BY txn_id
HAVING count(*) > 1
