WITH RECURSIVE bought AS (
    SELECT customer_id, month, merchant_category FROM gold_cells WHERE spend > 0
), subsets AS (
    SELECT customer_id, month, [merchant_category] AS items FROM bought
    UNION ALL
    SELECT customer_id, month, list_append(items, merchant_category)
    FROM subsets JOIN bought USING (customer_id, month)
    WHERE merchant_category > items[-1]
), support AS (
    SELECT items, count(*) AS baskets FROM subsets GROUP BY items
), everything AS (
    SELECT count(DISTINCT (customer_id, month)) AS n FROM bought
), rules AS (
    SELECT items, unnest(items) AS consequent, baskets FROM support WHERE baskets * 100 >= (SELECT n FROM everything)
)
SELECT array_to_string(a.items, ',') AS antecedent, consequent, r.baskets, r.baskets / a.baskets AS confidence,
    confidence / (c.baskets / (SELECT n FROM everything)) AS lift
FROM rules r
JOIN support a ON a.items = list_filter(r.items, lambda item: item <> consequent)
JOIN support c ON c.items = [consequent]
