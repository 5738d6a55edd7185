WITH counts AS (
    SELECT attribute, attribute_value, month, merchant_category AS dominant_category, count(*) AS customers
    FROM gold_cells UNPIVOT INCLUDE NULLS (attribute_value FOR attribute IN (city, card_type, age_band))
    WHERE is_dominant = 1
    GROUP BY ALL
)
SELECT *, customers / sum(customers) OVER (PARTITION BY attribute, attribute_value, month) AS share,
    share * sum(customers) OVER (PARTITION BY attribute, month)
        / sum(customers) OVER (PARTITION BY attribute, month, dominant_category) AS lift
FROM counts
