WITH months AS (
    SELECT count(*) AS cells, sum(spend_share) AS shares, sum(is_dominant) AS dominant
    FROM gold_cells
    GROUP BY customer_id, month
)
SELECT total_name, observed::BIGINT AS observed
FROM (
    SELECT 'customers', count(*) FROM card_customers
    UNION ALL SELECT 'repeated_customer_ids', count(*)
        FROM (SELECT 1 FROM card_customers GROUP BY customer_id HAVING count(*) > 1)
    UNION ALL SELECT 'customer_ids_off_range', count(*) FROM customer_id_coverage
    UNION ALL SELECT 'attribute_values_off_mix', count(*) FROM customer_attribute_mix WHERE NOT passed
    UNION ALL SELECT 'bronze_rows', count(*) FROM card_txns
    UNION ALL SELECT measure, observed FROM bronze_anomaly_checks
    UNION ALL SELECT 'anomalies_over_level', count(*) FROM bronze_anomaly_checks WHERE NOT passed
    UNION ALL SELECT 'repeated_txn_ids', count(*)
        FROM (SELECT 1 FROM silver_transactions GROUP BY txn_id HAVING count(*) > 1)
    UNION ALL SELECT 'silver_rows', count(*) FROM silver_transactions
    UNION ALL SELECT 'silver_categories', count(DISTINCT merchant_category) FROM silver_transactions
    UNION ALL SELECT 'reject_rows', count(*) FROM silver_rejects
    UNION ALL SELECT stage || '_rejects', rows_removed FROM silver_stage_counts WHERE stage_no > 1
    UNION ALL SELECT 'gold_rows', count(*) FROM gold_cells
    UNION ALL SELECT 'gold_txns', coalesce(sum(txns), 0) FROM gold_cells
    UNION ALL SELECT 'months_of_unusual_size', count(*) FROM months WHERE cells <> 4
    UNION ALL SELECT 'months_with_shares_off', count(*) FROM months WHERE abs(shares - 1) > 0.0001
    UNION ALL SELECT 'months_without_one_dominant', count(*) FROM months WHERE dominant <> 1
    UNION ALL SELECT segment, observed FROM segment_roster_checks
    UNION ALL SELECT 'segments_off_roster', count(*) FROM segment_roster_checks WHERE NOT passed
    UNION ALL SELECT 'unexpected_switches', count(*) FROM unexpected_switches
) totals (total_name, observed)
