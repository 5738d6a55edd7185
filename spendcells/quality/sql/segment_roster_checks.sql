WITH ordered AS (
    SELECT customer_id, row_number() OVER (ORDER BY length(customer_id), customer_id) AS place, count(*) OVER () AS n
    FROM card_customers
), memberships (segment, member, listed) AS (
    SELECT 'switchers_mid_period', customer_id IN (SELECT customer_id FROM switchers_mid_period), place <= n * 15 // 100
    FROM ordered
    UNION ALL
    SELECT 'switchers_first_last', customer_id IN (SELECT customer_id FROM switchers_first_last), place <= n * 15 // 100
    FROM ordered
    UNION ALL
    SELECT 'always_disagreeing_customers', customer_id IN (SELECT customer_id FROM always_disagreeing_customers),
        place > n - n // 4
    FROM ordered
    UNION ALL
    SELECT unnest(['switchers_mid_period', 'switchers_first_last', 'always_disagreeing_customers']), false, false
)
SELECT segment, count(*) FILTER (member) AS observed, count(*) FILTER (listed) AS expected,
    count(*) FILTER (listed AND NOT member) AS missing, count(*) FILTER (member AND NOT listed) AS unexpected,
    bool_and(member = listed) AS passed
FROM memberships
GROUP BY segment
