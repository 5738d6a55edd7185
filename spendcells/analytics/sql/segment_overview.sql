SELECT behaviour, spend_segment, count(*) AS customers,
    count(*) FILTER (visit_segment <> spend_segment) AS visiting_elsewhere, sum(txns)::BIGINT AS txns,
    sum(s.net_spend)::DECIMAL(22, 2) AS net_spend,
    sum(s.net_spend)::DOUBLE / nullif(sum(active_months), 0) AS spend_per_active_month
FROM customer_segments s
GROUP BY behaviour, spend_segment
