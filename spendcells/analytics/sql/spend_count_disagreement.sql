SELECT customer_id, month,
    first(merchant_category ORDER BY spend DESC, merchant_category) AS dom_by_spend,
    first(merchant_category ORDER BY txns DESC, merchant_category) AS dom_by_count,
    dom_by_spend <> dom_by_count AS disagrees
FROM gold_cells
GROUP BY customer_id, month
