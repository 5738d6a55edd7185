"""Registry of built-in queries by name. Each takes a SparkSession and a data directory and returns a DataFrame."""

from spendcells.analytics import (
    cross_sell,
    dashboard,
    dominance,
    projection,
    refunds,
    segments,
    shares,
    sketches,
    switches,
)
from spendcells.models import (
    category_repair,
    clusters,
    forecasts,
    lookalike,
    recommendations,
    unusual_months,
)
from spendcells.plans import bronze, export, feed, gate, gold, master, runs, silver
from spendcells.quality import cleaning, customers, raw_feed, rosters
from spendcells.streaming import alerts, daily, warehouse
from spendcells.warehouse import audits, load, publish, questions, stage, target, upsert

_ALL_QUERIES = (
    bronze.bronze_customers,
    bronze.bronze_transactions,
    silver.silver_transactions,
    silver.silver_rejects,
    gold.gold_cells,
    gate.validation_gate,
    export.gold_export,
    runs.medallion_run,
    runs.medallion_run_strict,
    runs.medallion_resume,
    feed.feed_landing,
    feed.feed_file_audit,
    master.customer_master_upsert,
    master.gold_attribute_refresh,
    master.reject_replay,
    gate.control_totals,
    cleaning.row_disposition,
    cleaning.silver_stage_counts,
    raw_feed.bronze_anomaly_checks,
    raw_feed.duplicate_txn_report,
    cleaning.unknown_customer_report,
    raw_feed.category_spelling_map,
    raw_feed.raw_column_profile,
    customers.customer_attribute_mix,
    customers.customer_id_coverage,
    rosters.segment_roster_checks,
    customers.customer_file_diff,
    customers.enrichment_fanout_check,
    publish.warehouse_publish,
    load.warehouse_load,
    stage.stage_line_violations,
    stage.stage_load_decisions,
    load.warehouse_load_resume,
    audits.load_history,
    audits.load_reconciliation,
    audits.warehouse_group_size_offenders,
    audits.warehouse_share_violations,
    audits.warehouse_dominance_violations,
    upsert.warehouse_upsert,
    target.gold_conform_violations,
    shares.customer_category_share,
    dominance.dominant_by_spend,
    switches.switcher_count,
    switches.switchers_first_last,
    dominance.spend_count_disagreement,
    dominance.always_disagreeing_customers,
    shares.pooled_category_share,
    switches.dominant_matrix,
    switches.switchers_mid_period,
    switches.unexpected_switches,
    switches.switch_definition_comparison,
    segments.customer_segments,
    dashboard.segment_mix_by_attribute,
    switches.dominant_transitions,
    switches.dominant_spells,
    dominance.rolling_dominant,
    dominance.wallet_concentration,
    shares.wallet_shift,
    refunds.refund_impact,
    segments.offer_audiences,
    segments.customer_rfm_scores,
    dashboard.spend_cube,
    dashboard.monthly_category_trend,
    dashboard.top_merchants,
    cross_sell.category_cross_sell_rules,
    sketches.approx_active_customers,
    sketches.approx_amount_quantiles,
    sketches.approx_heavy_keys,
    sketches.approx_audience_overlap,
    projection.segment_size_projection,
    dominance.dominant_by_count,
    switches.dominant_switches,
    raw_feed.arrival_lag_profile,
    questions.warehouse_category_share,
    questions.warehouse_dominant_category,
    questions.warehouse_switchers,
    refunds.refund_origins,
    dashboard.activity_cohorts,
    dashboard.segment_overview,
    warehouse.stream_warehouse_load,
    daily.stream_daily_category_spend,
    daily.stream_feed_quality,
    alerts.stream_switch_alerts,
    clusters.wallet_segment_refinement,
    lookalike.lookalike_audience,
    clusters.behaviour_clusters,
    forecasts.next_dominant_forecast,
    forecasts.switch_propensity,
    forecasts.next_month_spend_forecast,
    recommendations.merchant_recommendations,
    category_repair.category_repair,
    unusual_months.unusual_wallet_months,
)

QUERIES = {query.__name__: query for query in _ALL_QUERIES}
