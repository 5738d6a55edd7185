SELECT customer_id, a.month AS from_month, b.month AS to_month, a.category AS from_category, b.category AS to_category
FROM numbered_dominants a
JOIN numbered_dominants b USING (customer_id)
WHERE a.month_no = 3 AND b.month_no = 4 AND a.category <> b.category
