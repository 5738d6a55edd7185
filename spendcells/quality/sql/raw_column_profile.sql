WITH columns (table_name, column_name) AS (
    SELECT 'card_customers', unnest(['customer_id', 'city', 'card_type', 'age_band'])
    UNION ALL
    SELECT 'card_txns', unnest(['txn_id', 'customer_id', 'txn_date', 'merchant_id', 'merchant_category', 'amount'])
), texts AS (
    SELECT 'card_customers' AS table_name, column_name, v
    FROM card_customers UNPIVOT INCLUDE NULLS (v FOR column_name IN (customer_id, city, card_type, age_band))
    UNION ALL
    SELECT 'card_txns', column_name, v
    FROM card_txns UNPIVOT INCLUDE NULLS (
        v FOR column_name IN (txn_id, customer_id, txn_date, merchant_id, merchant_category, amount))
)
SELECT table_name, column_name, count(texts.column_name) AS row_total, row_total - count(v) AS null_values,
    count(*) FILTER (v = '') AS empty_values, count(*) FILTER (v <> trim(v, ' ')) AS padded_values,
    count(DISTINCT v) AS distinct_values, max(length(v))::INTEGER AS max_length
FROM columns
LEFT JOIN texts USING (table_name, column_name)
GROUP BY table_name, column_name
