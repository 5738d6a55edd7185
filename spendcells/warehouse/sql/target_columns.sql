SELECT * FROM (VALUES
    (1, 'customer_id', 16, NULL, NULL),
    (2, 'city', 32, NULL, NULL),
    (3, 'card_type', 16, NULL, NULL),
    (4, 'age_band', 16, NULL, NULL),
    (5, 'month', 7, NULL, NULL),
    (6, 'merchant_category', 32, NULL, NULL),
    (7, 'txns', NULL, 10000000000, 0.5),
    (8, 'spend', NULL, 1000000000000, 0.005),
    (9, 'customer_month_spend', NULL, 1000000000000, 0.005),
    (10, 'spend_share', NULL, 1000, 0.0000005),
    (11, 'is_dominant', NULL, 10, 0.5)
) columns (place, column_name, width, too_large, half_step)
