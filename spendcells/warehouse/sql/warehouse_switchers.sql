SELECT customer_id, arg_min(dominant_category, month) AS first_month_dominant,
    arg_max(dominant_category, month) AS last_month_dominant
FROM warehouse_dominant_category
GROUP BY customer_id
HAVING first_month_dominant <> last_month_dominant
