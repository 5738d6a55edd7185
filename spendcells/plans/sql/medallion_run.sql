SELECT output_name, row_total, net_spend::DECIMAL(22, 2) AS net_spend
FROM (
    SELECT 'silver_transactions', count(*), coalesce(sum(amount), 0) FROM silver_transactions
    UNION ALL SELECT 'bronze_customers', count(*), NULL FROM card_customers
    UNION ALL SELECT 'bronze_transactions', count(*), NULL FROM card_txns
    UNION ALL SELECT 'silver_customers', count(*), NULL FROM card_customers
    UNION ALL SELECT 'silver_rejects', count(*), NULL FROM silver_rejects
    UNION ALL SELECT 'gold_cells', count(*), coalesce(sum(spend), 0) FROM gold_cells
    UNION ALL SELECT 'validation_gate', 13, NULL
    UNION ALL SELECT 'gold_export', count(*), coalesce(sum(spend), 0) FROM gold_cells
) outputs (output_name, row_total, net_spend)
