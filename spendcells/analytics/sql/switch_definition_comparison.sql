WITH flags AS (
    SELECT customer_id IN (SELECT customer_id FROM switchers_first_last) AS first_last,
        customer_id IN (SELECT customer_id FROM switchers_mid_period) AS mid_period,
        count(DISTINCT category) > 1 AS any_change
    FROM numbered_dominants
    GROUP BY customer_id
)
SELECT first_last, mid_period, any_change, count(*) AS customers FROM flags GROUP BY ALL
