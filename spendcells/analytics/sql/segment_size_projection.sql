WITH RECURSIVE categories AS (
    SELECT merchant_category,
        count(*) FILTER (is_dominant = 1 AND month = (SELECT max(month) FROM gold_cells)) AS customers
    FROM gold_cells
    GROUP BY merchant_category
), moves AS (
    SELECT from_category, to_category, customers FROM dominant_transitions
    UNION ALL
    SELECT merchant_category, merchant_category,
        (merchant_category NOT IN (SELECT from_category FROM dominant_transitions))::BIGINT
    FROM categories
), rates AS (
    SELECT from_category, to_category, customers / sum(customers) OVER (PARTITION BY from_category) AS rate FROM moves
), steps (months_ahead, merchant_category, expected_customers) AS (
    SELECT 0, merchant_category, customers::DOUBLE FROM categories
    UNION ALL
    SELECT months_ahead + 1, to_category, sum(expected_customers * rate)
    FROM steps JOIN rates ON from_category = merchant_category
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT * FROM steps
