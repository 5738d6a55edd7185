WITH retried AS (
    SELECT t.*,
        CASE
            WHEN m.customer_id IS NULL THEN 'unknown_customer'
            WHEN clean_amount IS NULL THEN 'unparseable_amount'
            WHEN clean_category IS NULL THEN 'unknown_category'
            WHEN is_real_day IS NOT TRUE THEN 'unparseable_date'
            ELSE 'accepted'
        END AS outcome
    FROM judged_transactions t
    LEFT JOIN customer_master_upsert m USING (customer_id)
    WHERE survives AND reason = 'unknown_customer'
)
SELECT txn_id, customer_id, outcome, if(outcome = 'accepted', clean_category, NULL) AS merchant_category,
    if(outcome = 'accepted', clean_amount, NULL) AS amount
FROM retried
