SELECT *, sha256(concat(customer_id, '||', city, '||', card_type, '||', age_band)) AS _row_hash
FROM (SELECT nullif(COLUMNS(*), '') FROM card_customers)
