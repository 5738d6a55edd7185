SELECT customer_id, count(*) AS txns, sum(clean_amount)::DECIMAL(22, 2) AS net_amount,
    count(*) - count(clean_amount) AS unreadable_amounts,
    (SELECT min(c.customer_id) FROM card_customers c
     WHERE translate(trim(c.customer_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
         = translate(trim(t.customer_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    ) AS likely_customer_id
FROM judged_transactions t
WHERE survives AND reason = 'unknown_customer'
GROUP BY customer_id
