WITH attribute_values AS (
    SELECT attribute, attribute_value, 1 AS customers
    FROM landed_customers UNPIVOT INCLUDE NULLS (attribute_value FOR attribute IN (city, card_type, age_band))
    UNION ALL
    SELECT 'card_type', unnest(['Silver', 'Gold', 'Platinum']), 0
), counts AS (
    SELECT attribute, attribute_value, sum(customers)::BIGINT AS customers,
        (SELECT count(*) FROM card_customers) * CASE
            WHEN attribute = 'city' THEN 0.10
            WHEN attribute = 'age_band' THEN 0.20
            WHEN attribute_value = 'Silver' THEN 0.50
            WHEN attribute_value IN ('Gold', 'Platinum') THEN 0.25
            ELSE 0
        END AS target
    FROM attribute_values
    GROUP BY attribute, attribute_value
)
SELECT attribute, attribute_value, customers, target::DOUBLE AS expected,
    abs(customers - target) * 20 <= target AS passed
FROM counts
