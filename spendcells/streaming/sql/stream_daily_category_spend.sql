SELECT txn_date, merchant_category, count(*) FILTER (NOT is_late) AS txns,
    sum(if(is_late, 0, amount))::DECIMAL(22, 2) AS spend, count(*) FILTER (is_late) AS late_txns
FROM (SELECT *, arrived_at::DATE - txn_date > 7 AS is_late FROM first_valid_arrivals)
GROUP BY ALL
