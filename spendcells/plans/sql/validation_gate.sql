WITH named AS (
    SELECT map(list(total_name), list(observed)) AS total FROM control_totals
)
SELECT check_name, blocking, observed, CASE WHEN observed = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM named, LATERAL (VALUES
    ('customers_unique', true, total['repeated_customer_ids']),
    ('txns_unique', true, total['repeated_txn_ids']),
    ('stages_close', true,
        abs(total['bronze_rows'] - total['duplicate_extras'] - total['reject_rows'] - total['silver_rows'])),
    ('gold_closes', true, abs(total['silver_rows'] - total['gold_txns'])),
    ('shares_sum', true, total['months_with_shares_off']),
    ('one_dominant', true, total['months_without_one_dominant']),
    ('four_categories', false, total['months_of_unusual_size']),
    ('id_range', false, total['customer_ids_off_range']),
    ('category_domain', false, total['unknown_category_rejects']),
    ('stable_blocks', false, total['unexpected_switches']),
    ('customer_mix', false, total['attribute_values_off_mix']),
    ('bronze_anomalies', false, total['anomalies_over_level']),
    ('segment_rosters', false, total['segments_off_roster'])
) checks (check_name, blocking, observed)
