SELECT a.customer_id, a.month AS from_month, b.month AS to_month,
    a.category AS from_category, b.category AS to_category,
    date_diff('month', (a.month || '-01')::DATE, (b.month || '-01')::DATE)::INTEGER AS months_apart
FROM numbered_dominants a
ASOF JOIN numbered_dominants b ON a.customer_id = b.customer_id AND a.month < b.month
WHERE a.category <> b.category
