-- The exact quotient to six decimals, half away from zero, in whole-number arithmetic on cents.
SELECT * REPLACE (
    (sign(spend) * sign(customer_month_spend) * (
        ((abs(spend) * 100)::HUGEINT * 2000000 + (abs(customer_month_spend) * 100)::HUGEINT)
        // nullif((abs(customer_month_spend) * 200)::HUGEINT, 0)
    ))::DECIMAL(30, 0) * 0.000001 AS spend_share)
FROM gold_cells
