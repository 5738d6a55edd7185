WITH quarters AS (
    SELECT customer_id, merchant_category,
        greatest(sum(spend) FILTER (month BETWEEN '2025-01' AND '2025-03'), 0)::DOUBLE AS earlier,
        greatest(sum(spend) FILTER (month BETWEEN '2025-04' AND '2025-06'), 0)::DOUBLE AS later
    FROM gold_cells
    GROUP BY ALL
), totals AS (
    SELECT customer_id, sum(earlier) AS all_earlier, sum(later) AS all_later FROM quarters GROUP BY ALL
)
SELECT customer_id, sum(abs(earlier / all_earlier - later / all_later)) / 2 AS shift,
    first(merchant_category ORDER BY earlier DESC, merchant_category) AS earlier_top,
    first(merchant_category ORDER BY later DESC, merchant_category) AS later_top
FROM quarters
JOIN totals USING (customer_id)
WHERE all_earlier > 0 AND all_later > 0
GROUP BY customer_id
