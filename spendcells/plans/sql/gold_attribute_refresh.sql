SELECT g.* REPLACE (m.city AS city, m.card_type AS card_type, m.age_band AS age_band),
    m.action = 'updated' AS refreshed
FROM gold_cells g
JOIN customer_master_upsert m USING (customer_id)
