SELECT a.month AS from_month, a.category AS from_category, b.category AS to_category, count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY a.month, a.category) AS probability
FROM numbered_dominants a
JOIN numbered_dominants b USING (customer_id)
WHERE date_diff('month', (a.month || '-01')::DATE, (b.month || '-01')::DATE) = 1
GROUP BY 1, 2, 3
