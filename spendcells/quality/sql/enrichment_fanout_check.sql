WITH totals AS (
    SELECT customer_id, count(*) AS cells, sum(spend) AS spend,
        (SELECT count(*) FROM customer_refresh r WHERE r.customer_id = g.customer_id) AS matches
    FROM gold_cells g
    GROUP BY customer_id
)
SELECT customer_id, matches, cells, cells * matches AS joined_cells,
    (spend * (matches - 1))::DECIMAL(22, 2) AS spend_error
FROM totals
WHERE matches <> 1
