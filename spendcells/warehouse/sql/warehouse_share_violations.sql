SELECT customer_id, month, sum(spend_share)::DECIMAL(19, 6) AS share_sum, sum(spend)::DECIMAL(22, 2) AS spend_sum,
    share_sum NOT BETWEEN 0.9999 AND 1.0001 AS shares_off, bool_or(customer_month_spend <> true_total) AS total_off
FROM (SELECT *, sum(spend) OVER (PARTITION BY customer_id, month) AS true_total FROM warehouse_load)
GROUP BY customer_id, month
HAVING shares_off OR total_off
