WITH spellings AS (
    SELECT merchant_category AS raw_category, count(*) AS row_total FROM landed_transactions GROUP BY 1
)
SELECT raw_category,
    list_reduce(list_transform(string_split(lower(trim(raw_category, ' ')), ' '), lambda w: upper(w[1]) || w[2:]),
        lambda a, b: a || ' ' || b) AS normalized,
    coalesce(normalized IN ('Groceries', 'Fuel', 'Dining', 'Travel', 'Electronics', 'Apparel', 'Utilities', 'Health'),
        false) AS is_canonical,
    row_total
FROM spellings
