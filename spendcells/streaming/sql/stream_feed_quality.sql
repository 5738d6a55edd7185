SELECT arrived_at::DATE AS arrival_day, count(*) AS rows_in,
    count(*) FILTER (reason = 'unknown_customer') AS unknown_customer,
    count(*) FILTER (reason = 'unparseable_amount') AS unparseable_amount,
    count(*) FILTER (reason = 'unknown_category') AS unknown_category,
    count(*) FILTER (reason = 'unparseable_date') AS unparseable_date,
    20 * count(reason) > count(*) AS alert
FROM judged_transactions
GROUP BY arrival_day
