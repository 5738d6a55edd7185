SELECT txn_id, customer_id, txn_date, merchant_id, clean_category AS merchant_category,
    t.merchant_category AS merchant_category_raw, clean_amount AS amount
FROM judged_transactions t
WHERE survives AND reason IS NULL
