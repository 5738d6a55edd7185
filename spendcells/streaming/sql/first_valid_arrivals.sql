SELECT customer_id, txn_date::DATE AS txn_date, clean_category AS merchant_category, clean_amount AS amount, arrived_at
FROM judged_transactions
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY arrived_at, survivor_order) = 1
