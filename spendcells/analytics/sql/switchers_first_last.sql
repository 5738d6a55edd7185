SELECT customer_id, arg_min(category, month) AS first_month_dominant, arg_max(category, month) AS last_month_dominant
FROM numbered_dominants
GROUP BY customer_id
HAVING first_month_dominant <> last_month_dominant
