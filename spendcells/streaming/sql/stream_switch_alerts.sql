WITH running AS (
    SELECT customer_id, merchant_category, arrived_at,
        sum(sum(amount)) OVER history AS total, lead(arrived_at, 1, 'infinity') OVER history AS valid_until
    FROM first_valid_arrivals
    GROUP BY customer_id, merchant_category, arrived_at
    WINDOW history AS (PARTITION BY customer_id, merchant_category ORDER BY arrived_at)
), leaders AS (
    SELECT t.customer_id, t.arrived_at, first(merchant_category ORDER BY total DESC, merchant_category) AS to_category,
        max(total)::DECIMAL(22, 2) AS leader_spend
    FROM (SELECT DISTINCT customer_id, arrived_at FROM running) t
    JOIN running r ON r.customer_id = t.customer_id AND r.arrived_at <= t.arrived_at AND t.arrived_at < r.valid_until
    GROUP BY ALL
)
SELECT customer_id, arrived_at, lag(to_category) OVER (PARTITION BY customer_id ORDER BY arrived_at) AS from_category,
    to_category, leader_spend
FROM leaders
QUALIFY from_category <> to_category
