SELECT customer_id, month, first(merchant_category ORDER BY g.txns DESC, merchant_category) AS dominant_category,
    max(g.txns) AS txns, max(g.txns) / sum(g.txns) AS visit_share
FROM gold_cells g
GROUP BY customer_id, month
