-- Every raw transaction under the four rules. Those of the incoming files have no arrival time.
WITH raw AS (
    SELECT * FROM landed_transactions
    UNION ALL BY NAME
    SELECT * EXCLUDE (file_name, line_no, corrupt_record) FROM feed_landing WHERE corrupt_record IS NULL
), typed AS (
    SELECT *,
        sha256(concat(txn_id, '||', customer_id, '||', txn_date, '||', merchant_id, '||',
                      merchant_category, '||', amount)) AS _row_hash,
        CASE WHEN regexp_full_match(amount, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
            THEN try_cast(try_cast(amount AS DECIMAL(38, 20)) AS DECIMAL(12, 2)) END AS clean_amount,
        list_filter(['Groceries', 'Fuel', 'Dining', 'Travel', 'Electronics', 'Apparel', 'Utilities', 'Health'],
            lambda name: regexp_full_match(merchant_category, '[ A-Za-z]*')
                AND lower(name) = lower(trim(merchant_category, ' ')))[1] AS clean_category,
        regexp_full_match(txn_date, '\d{4}-\d\d-\d\d') AND txn_date >= '0001'
            AND try_cast(txn_date AS DATE) IS NOT NULL AS is_real_day
    FROM raw
)
SELECT *,
    CASE
        WHEN NOT EXISTS (SELECT 1 FROM card_customers c WHERE c.customer_id = typed.customer_id)
            THEN 'unknown_customer'
        WHEN clean_amount IS NULL THEN 'unparseable_amount'
        WHEN clean_category IS NULL THEN 'unknown_category'
        WHEN is_real_day IS NOT TRUE THEN 'unparseable_date'
    END AS reason,
    row_number() OVER (
        PARTITION BY txn_id
        ORDER BY txn_date NULLS FIRST, merchant_id NULLS FIRST, amount NULLS FIRST, _row_hash
    ) AS survivor_order
FROM typed
