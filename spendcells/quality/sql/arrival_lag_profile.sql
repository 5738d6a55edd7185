WITH lags AS (
    SELECT left(txn_date, 7) AS month, (arrived_at::DATE - try_cast(txn_date AS DATE))::INTEGER AS lag_days,
        count(*) AS row_total
    FROM judged_transactions
    WHERE is_real_day
    GROUP BY ALL
)
SELECT *,
    sum(row_total) OVER (PARTITION BY month ORDER BY lag_days) / sum(row_total) OVER (PARTITION BY month)
        AS share_arrived
FROM lags
