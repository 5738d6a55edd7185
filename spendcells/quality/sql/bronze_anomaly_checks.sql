WITH counts AS (
    SELECT count(*) AS n,
        n - count(DISTINCT coalesce(txn_id, '')) AS extras,
        count(*) FILTER (customer_id = 'CUST9999') AS placeholders,
        count(*) FILTER (amount = 'NA') AS missing,
        count(*) FILTER (clean_amount < 0) AS negative,
        count(*) FILTER (merchant_category IN ('groceries ', 'DINING', ' Fuel')) AS misspelt,
        count(DISTINCT coalesce(merchant_category, '')) AS spellings,
        (SELECT count(*) FROM card_customers WHERE customer_id = 'CUST9999') AS in_master
    FROM judged_transactions
)
SELECT measure, observed, allowed, observed <= allowed AS passed
FROM counts, LATERAL (VALUES
    ('duplicate_extras', extras, 1500 * n // 121900),
    ('placeholder_rows', placeholders, 400 * n // 121900),
    ('na_amounts', missing, 800 * n // 121900),
    ('negative_amounts', negative, 600 * n // 121900),
    ('spelling_anomalies', misspelt, 250 * n // 121900),
    ('raw_spellings', spellings, 11),
    ('placeholder_in_master', in_master, 0)
) levels (measure, observed, allowed)
