WITH refunds AS (
    SELECT customer_id, merchant_id, try_cast(txn_date AS DATE) AS refund_date, count(*) AS refunds,
        sum(amount)::DECIMAL(22, 2) AS refund_amount
    FROM silver_transactions
    WHERE amount < 0
    GROUP BY ALL
), traced AS (
    SELECT *, (
        SELECT max(try_cast(p.txn_date AS DATE))
        FROM silver_transactions p
        WHERE p.customer_id = r.customer_id AND p.merchant_id = r.merchant_id AND p.amount > 0
            AND try_cast(p.txn_date AS DATE) <= r.refund_date
    ) AS purchase_date
    FROM refunds r
)
SELECT *, datediff('month', purchase_date, refund_date) > 0 AS crosses_months
FROM traced
