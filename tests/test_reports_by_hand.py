"""Report tests on small synthetic inputs with hand-computed results, covering ties, nulls and boundary values."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from hashlib import sha256

import pytest

from spendcells.plans.feed import HEADER
from spendcells.queries import QUERIES
from spendcells.warehouse.target import TABLE_NAME
from tests.helpers import assert_same_rows, customer, rows, txn, write_inputs

JUNE = datetime(2025, 6, 1)


@pytest.fixture
def ask(spark, tmp_path_factory):
    return lambda name, **tables: QUERIES[name](
        spark, write_inputs(tmp_path_factory.mktemp("inputs"), **tables)
    )


def make_purchase_inputs(*purchases: str, customers=()) -> dict:
    """Build input tables from 2025 purchases, each formatted as 'customer MM-DD category amount [merchant]'."""
    fields = [[*purchase.split(), "M1"] for purchase in purchases]
    txns = [
        txn(
            f"T{i}",
            customer_id,
            f"2025-{day}",
            None if merchant == "-" else merchant,
            category,
            amount,
        )
        for i, (customer_id, day, category, amount, merchant, *_) in enumerate(fields)
    ]
    customers_by_id = {row[1]: customer(row[1]) for row in txns} | {
        row[0]: row for row in customers
    }
    return {"card_txns": txns, "card_customers": customers_by_id.values()}


def make_gold_line(
    customer_id: str,
    category: str = "Fuel",
    spend=5,
    total=5,
    share="1",
    flag=1,
    month: str = "2024-07",
) -> str:
    return f"{customer_id},Town,Gold,18-25,{month},{category},1,{spend},{total},{share},{flag}"


def make_upload_inputs(*files: list[str], days=None, names=None, declared=None) -> dict:
    """Build input tables for uploads with IDs starting at 1. By default, file names are unique and timestamps equal."""
    upload_ids = range(1, len(files) + 1)
    metadata = zip(
        upload_ids,
        names or upload_ids,
        days or [0] * len(files),
        declared or [None] * len(files),
    )
    return {
        "stage_uploads": [
            (n, f"{name}.csv", str(n), JUNE + timedelta(day), count)
            for n, name, day, count in metadata
        ],
        "stage_lines": [
            (n, *line)
            for n, lines in zip(upload_ids, files)
            for line in enumerate(["header", *lines], 1)
        ],
    }


def expect(result_df, *expected: tuple) -> None:
    assert_same_rows(result_df.collect(), expected)


def test_feed_file_audit(ask):
    duplicate_line = "T1,C1,2025-07-01,M1,Fuel,1"
    missing_id_line = ",C1,2025-07-01,M1,Fuel,1"
    files = {
        "full": [
            "﻿" + HEADER.upper(),
            duplicate_line,
            duplicate_line,
            "T1,short",
            "",
            missing_id_line,
        ],
        "bare": [HEADER],
        "headless": [duplicate_line, duplicate_line],
    }
    lines = [
        (name, *line)
        for name, file_lines in files.items()
        for line in enumerate(file_lines, 1)
    ]
    audit_df = ask(
        "feed_file_audit", feed_lines=lines, card_txns=[txn("T1"), txn("T1"), txn(None)]
    )
    expect(
        audit_df,
        ("full", True, 4, 1, 1, 2),
        ("bare", True, 0, 0, 0, 0),
        ("headless", False, 1, 0, 0, 1),
    )


def test_silver_stage_counts_attribute_row_to_first_failed_check(ask):
    txns = [
        txn("T1"),
        txn("T1"),
        txn("T2", "nobody", amount="NA"),
        txn("T3", amount="NA", category="?", day="?"),
    ]
    expect(
        ask(
            "silver_stage_counts",
            card_txns=[*txns, txn("T4", day="2025-02-30")],
            card_customers=[customer("C1")],
        ),
        (1, "duplicate", 5, 1, 4),
        (2, "unknown_customer", 4, 1, 3),
        (3, "unparseable_amount", 3, 1, 2),
        (4, "unknown_category", 2, 0, 2),
        (5, "unparseable_date", 2, 1, 1),
    )


def test_duplicate_txn_report_compares_raw_strings(ask):
    default_arrival = datetime(2025, 1, 6)
    txns = [
        txn("same"),
        txn("same", arrived=JUNE),
        txn("once"),
        txn(None, merchant=None),
        txn("", amount="10.0"),
    ]
    report_df = ask("duplicate_txn_report", card_txns=txns)
    expect(
        report_df,
        ("same", 1, 1, None, default_arrival, JUNE),
        (None, 1, 2, "merchant_id,amount", default_arrival, default_arrival),
    )


def test_unknown_customer_report_suggests_smallest_normalized_match(ask):
    txns = [
        txn("T1", " c1", amount="1.005"),
        txn("T2", " c1", amount="NA"),
        txn("T3", None, amount="NA"),
    ]
    report_df = ask(
        "unknown_customer_report",
        card_txns=txns,
        card_customers=[customer("c1"), customer("C1")],
    )
    expect(report_df, (" c1", 2, Decimal("1.01"), 1, "C1"), (None, 1, None, 1, None))


def test_raw_column_profile_distinguishes_empty_from_null(ask):
    cities = [None, "", " a", "a", "A", "a", "😀😀😀", "\ta"]
    profile_df = ask(
        "raw_column_profile",
        card_customers=[customer(str(n), city) for n, city in enumerate(cities)],
    )
    assert profile_df.count() == 10
    expect(
        profile_df.where("column_name IN ('city', 'amount')"),
        ("card_customers", "city", 8, 1, 1, 1, 6, 3),
        ("card_txns", "amount", 0, 0, 0, 0, 0, None),
    )


def test_enrichment_fanout_check(ask):
    tables = make_purchase_inputs(
        "A 01-01 Fuel 5", "A 02-01 Fuel -2", "B 01-01 Fuel 7", "C 01-01 Fuel 9"
    )
    refresh_rows = [
        (i, *customer(customer_id))
        for i, customer_id in enumerate(["A", "A", "A", "b", "C", "D", "D"])
    ]
    expect(
        ask("enrichment_fanout_check", **tables, customer_refresh=refresh_rows),
        ("A", 3, 2, 6, 6),
        ("B", 0, 1, 0, -7),
    )


def test_arrival_lag_profile_counts_calendar_days(ask):
    arrivals = [
        datetime(2025, 1, 5, 23, 59),
        datetime(2025, 1, 6),
        datetime(2025, 1, 6, 23),
        datetime(2025, 2, 4),
    ]
    txns = [txn("T1", arrived=arrival) for arrival in arrivals] + [
        txn("T2", day="soon")
    ]
    lags_df = ask("arrival_lag_profile", card_txns=txns)
    expect(
        lags_df,
        ("2025-01", 0, 1, 0.25),
        ("2025-01", 1, 2, 0.75),
        ("2025-01", 30, 1, 1.0),
    )


def test_load_history_has_inclusive_bounds_and_breaks_ties_by_highest_id(ask):
    start = datetime(2025, 6, 24)
    end = datetime(2025, 7, 1)
    epsilon = timedelta(microseconds=1)
    entries = [
        (TABLE_NAME, time) for time in (start - epsilon, start, end, end, end + epsilon)
    ] + [("OTHER", end)]
    log = [
        (load_id, table, "a.csv", "0", time, 0, None, "LOAD_FAILED")
        for load_id, (table, time) in enumerate(entries)
    ]
    assert rows(ask("load_history", load_log=log), "recency_rank", "load_id") == [
        (1, 3),
        (2, 2),
        (3, 1),
    ]


def test_load_reconciliation(ask):
    tables = make_upload_inputs(
        [make_gold_line("A"), make_gold_line("A")],
        [],
        [make_gold_line("B")],
        ["short"],
        declared=[3, 0, None, 1],
    )
    expect(
        ask("load_reconciliation", **tables),
        (1, "1.csv", 2, 3, -1, False),
        (2, "2.csv", 0, 0, 0, True),
        (3, "3.csv", 1, None, None, None),
    )


def test_warehouse_group_size_offenders_count_rows_not_categories(ask):
    tables = make_upload_inputs(
        [make_gold_line("four")] * 4 + [make_gold_line("five")] * 4,
        [make_gold_line("five", "Travel"), make_gold_line("Five")],
    )
    expect(
        ask("warehouse_group_size_offenders", **tables),
        ("five", "2024-07", 5, 2, 2),
        ("Five", "2024-07", 1, 1, 1),
    )


def test_warehouse_share_violations_tolerance_is_inclusive(ask):
    lines = [
        make_gold_line("edge", share="0.9999"),
        make_gold_line("over", share="1.000101"),
        make_gold_line("total", total="5.01"),
    ]
    expect(
        ask("warehouse_share_violations", **make_upload_inputs(lines)),
        ("over", "2024-07", Decimal("1.000101"), 5, True, False),
        ("total", "2024-07", 1, 5, False, True),
    )


def test_warehouse_dominance_violations(ask):
    tied_lines = [
        make_gold_line("tie", "Travel"),
        make_gold_line("tie", "Dining", flag=0),
    ]
    duplicate_category_lines = [
        make_gold_line("ok", "Travel", 6),
        make_gold_line("ok", flag=0),
        make_gold_line("ok", flag=0),
    ]
    expect(
        ask(
            "warehouse_dominance_violations",
            **make_upload_inputs(
                [
                    *tied_lines,
                    *duplicate_category_lines,
                    make_gold_line("none", flag=2),
                    *[make_gold_line("two")] * 2,
                ]
            ),
        ),
        ("tie", "2024-07", 1, "Dining", "wrong_category"),
        ("none", "2024-07", 0, "Fuel", "none_flagged"),
        ("two", "2024-07", 2, "Fuel", "several_flagged"),
    )


def test_warehouse_upsert_takes_each_customer_month_from_latest_upload(ask):
    latest_lines = [make_gold_line("A", spend=1), make_gold_line("A", spend=2)]
    tables = make_upload_inputs(
        latest_lines,
        [make_gold_line("A", "Travel"), make_gold_line("B", spend=3)],
        [make_gold_line("B", spend=4)],
        days=[20, 0, 0],
    )
    merged_df = ask("warehouse_upsert", **tables).select(
        "customer_id", "merchant_category", "spend", "upload_id"
    )
    expect(merged_df, ("A", "Fuel", 2, 1), ("B", "Fuel", 4, 3))


def test_warehouse_category_share_deduplicates_lines_and_reexported_months(ask):
    august_line = make_gold_line("A", spend=10, share="0.5", month="2024-08")
    tables = make_upload_inputs(
        [
            august_line,
            august_line,
            make_gold_line("A", share="0.9"),
            make_gold_line("A", "Travel"),
        ],
        [make_gold_line("A", spend=2, share="0.2")],
    )
    expect(ask("warehouse_category_share", **tables), ("A", "Fuel", 0.35, 2, 12, 2))


def test_switch_definition_comparison(ask):
    tables = make_purchase_inputs(
        *("loyal 03-01 Fuel 1", "loyal 04-01 Fuel 1", "once 05-01 Fuel 1"),
        *("mid 03-01 Fuel 1", "mid 04-01 Travel 1"),
        *("gap 01-01 Fuel 1", "gap 06-01 Travel 1"),
        *("back 01-01 Fuel 1", "back 02-01 Travel 1", "back 06-01 Fuel 1"),
    )
    expected = [
        (False, False, False, 2),
        (True, True, True, 1),
        (True, False, True, 1),
        (False, False, True, 1),
    ]
    expect(ask("switch_definition_comparison", **tables), *expected)


def test_customer_segments_and_segment_overview(ask):
    split_purchases = [
        f"split 0{month}-01 {spend}"
        for month in range(1, 7)
        for spend in ("Travel 9", "Fuel 1", "Fuel 1")
    ]
    tables = make_purchase_inputs(
        *split_purchases,
        *(
            "tie 01-01 Travel 5",
            "tie 01-01 Dining 5",
            "diner 01-01 Dining 1",
            "diner 02-01 Dining 1",
        ),
        *("moved 01-01 Fuel 5", "moved 02-01 Travel -9"),
        *("back 01-01 Fuel 1", "back 02-01 Travel 4", "back 03-01 Fuel 1"),
        customers=[customer("idle")],
    )
    expect(
        ask("customer_segments", **tables),
        ("split", 6, 18, 66, "Travel", "Fuel", "split"),
        ("tie", 1, 2, 10, "Dining", "Dining", "loyal"),
        ("diner", 2, 2, 2, "Dining", "Dining", "loyal"),
        ("moved", 2, 2, -4, "Fuel", "Fuel", "switcher"),
        ("back", 3, 3, 6, "Travel", "Fuel", "mixed"),
        ("idle", 0, 0, 0, None, None, "inactive"),
    )
    expect(
        ask("segment_overview", **tables),
        ("split", "Travel", 1, 1, 18, 66, 11.0),
        ("loyal", "Dining", 2, 0, 4, 12, 4.0),
        ("switcher", "Fuel", 1, 0, 2, -4, -2.0),
        ("mixed", "Travel", 1, 1, 3, 6, 2.0),
        ("inactive", None, 1, 0, 0, 0, None),
    )


def test_segment_mix_by_attribute_treats_null_as_a_value(ask):
    null_city_customers = [customer("C", None), customer("D", None)]
    tables = make_purchase_inputs(
        "A 01-01 Fuel 1",
        "B 01-01 Fuel 1",
        "C 01-01 Fuel 1",
        "D 01-01 Travel 1",
        customers=null_city_customers,
    )
    expect(
        ask("segment_mix_by_attribute", **tables)
        .where("attribute = 'city'")
        .drop("attribute", "month"),
        ("Town", "Fuel", 2, 1.0, 4 / 3),
        (None, "Fuel", 1, 0.5, 2 / 3),
        (None, "Travel", 1, 0.5, 2.0),
    )


def test_dominant_transitions_span_year_boundary_but_not_month_gaps(ask):
    tables = make_purchase_inputs(
        "A 01-01 Fuel 1", "B 01-01 Travel 1", "C 01-01 Travel 1", "D 02-01 Travel 1"
    )
    tables["card_txns"] += [
        txn(f"old {customer_id}", customer_id, "2024-12-31") for customer_id in "ABCD"
    ]
    expected = [
        ("2024-12", "Fuel", "Fuel", 1, 1 / 3),
        ("2024-12", "Fuel", "Travel", 2, 2 / 3),
    ]
    expect(ask("dominant_transitions", **tables), *expected)


def test_wallet_concentration(ask):
    tables = make_purchase_inputs(
        *("tie 01-01 Travel 2", "tie 01-01 Fuel 2", "tie 01-01 Dining 2"),
        *(
            "clear 01-01 Travel 3",
            "clear 01-01 Fuel 1",
            "clear 01-01 Dining -8",
            "refund 01-01 Fuel -1",
        ),
    )
    expect(
        ask("wallet_concentration", **tables).drop("month"),
        ("tie", "Dining", "Fuel", 0, 1 / 3),
        ("clear", "Travel", "Fuel", 2, 10 / 16),
        ("refund", "Fuel", None, None, None),
    )


def test_wallet_shift_splits_periods_at_end_of_march(ask):
    tables = make_purchase_inputs(
        *(
            "A 03-31 Travel 5",
            "A 01-01 Fuel 5",
            "A 04-01 Travel 30",
            "A 06-30 Fuel 10",
            "A 05-01 Dining -99",
        ),
        *("A 07-01 Health 500", "B 01-01 Fuel 5", "B 04-01 Fuel -5"),
    )
    expect(ask("wallet_shift", **tables), ("A", 0.25, "Fuel", "Travel"))


def test_refund_impact(ask):
    tables = make_purchase_inputs(
        *("flip 01-01 Travel 9", "flip 01-02 Travel -4", "flip 01-03 Fuel 5"),
        *("late 01-01 Fuel 3", "late 02-01 Fuel -3", "zero 01-01 Fuel 0"),
    )
    expect(
        ask("refund_impact", **tables),
        ("flip", "2025-01", 1, -4, 14, 10, "Fuel", "Travel", True),
        ("late", "2025-02", 1, -3, 0, -3, "Fuel", None, False),
    )


def test_refund_origins_keep_unmatched_refunds(ask):
    tables = make_purchase_inputs(
        *("A 01-10 Fuel 9", "A 01-31 Fuel 9", "A 02-01 Fuel -1", "A 02-01 Fuel -2"),
        *("A 02-02 Fuel 9", "A 02-02 Fuel -4"),
        *(
            "A 03-01 Fuel -5 M2",
            "B 01-01 Fuel 5 M2",
            "A 01-01 Fuel 6 -",
            "A 03-01 Fuel -6 -",
        ),
    )
    expect(
        ask("refund_origins", **tables),
        ("A", "M1", date(2025, 2, 1), 2, -3, date(2025, 1, 31), True),
        ("A", "M1", date(2025, 2, 2), 1, -4, date(2025, 2, 2), False),
        ("A", "M2", date(2025, 3, 1), 1, -5, None, None),
        ("A", None, date(2025, 3, 1), 1, -6, None, None),
    )


def test_refund_origins_reconcile_with_silver_refunds(spark, odd_data):
    refunds_df = QUERIES["silver_transactions"](spark, odd_data).where("amount < 0")
    origin_totals_df = QUERIES["refund_origins"](spark, odd_data).selectExpr(
        "sum(refunds)", "sum(refund_amount)"
    )
    assert tuple(origin_totals_df.first()) == tuple(
        refunds_df.selectExpr("count(*)", "sum(amount)").first()
    )


def test_offer_audiences_keep_top_100_and_break_ties_by_lowest_id(ask):
    tied_purchases = [f"C{i:03d} 04-01 Fuel 5" for i in range(101)]
    other_purchases = [
        "Z 06-30 Fuel 6",
        "early 03-31 Fuel 9",
        "even 05-01 Travel 0",
        "nowhere 05-01 Fuel 1",
    ]
    audiences_df = ask(
        "offer_audiences",
        **make_purchase_inputs(
            *tied_purchases, *other_purchases, customers=[customer("nowhere", None)]
        ),
    )
    expected = [
        (None, 1, "nowhere"),
        ("Town", 1, "Z"),
        *[("Town", n + 2, f"C{n:03d}") for n in range(99)],
    ]
    assert rows(audiences_df, "city", "audience_rank", "customer_id") == expected


def test_customer_rfm_scores_count_only_strictly_lower_ranked_customers(ask):
    purchases = [
        "A 01-10 Fuel 9",
        "A 01-01 Fuel 0",
        "B 01-10 Fuel 5",
        "C 01-08 Fuel 5",
        "D 01-07 Fuel 1",
    ]
    expect(
        ask(
            "customer_rfm_scores", **make_purchase_inputs(*purchases, "E 01-01 Fuel -1")
        ),
        ("A", 0, 2, 9, 4, 5, 5),
        ("B", 0, 1, 5, 4, 1, 3),
        ("C", 2, 1, 5, 3, 1, 3),
        ("D", 3, 1, 1, 2, 1, 2),
        ("E", 9, 1, -1, 1, 1, 1),
    )


def test_spend_cube_distinguishes_null_city_from_rollup(ask):
    tables = make_purchase_inputs(
        "A 01-01 Fuel 1",
        "A 02-01 Travel 2",
        "B 01-01 Fuel -4",
        customers=[customer("B", None)],
    )
    cube_df = ask("spend_cube", **tables)
    assert rows(cube_df.groupBy("rolled_up").sum("txns", "spend")) == [
        (grouping_id, 3, -1) for grouping_id in range(16)
    ]
    expect(
        cube_df.where("rolled_up IN (7, 14, 15)").drop("card_type", "age_band"),
        (7, "Town", None, 1, 2, 3),
        (7, None, None, 1, 1, -4),
        (14, None, "Fuel", 2, 2, -3),
        (14, None, "Travel", 1, 1, 2),
        (15, None, None, 2, 3, -1),
    )


def test_monthly_category_trend_compares_with_previous_calendar_month(ask):
    tables = make_purchase_inputs(
        "A 01-01 Fuel 3",
        "B 01-01 Fuel 1",
        "A 02-01 Fuel 6",
        "A 02-01 Travel -6",
        "A 04-01 Fuel 2",
    )
    expect(
        ask("monthly_category_trend", **tables),
        ("2025-01", "Fuel", 2, 2, 2, 4, 1.0, None, 4),
        ("2025-02", "Fuel", 1, 1, 1, 6, None, 2, 10),
        ("2025-02", "Travel", 1, 0, 1, -6, None, None, -6),
        ("2025-04", "Fuel", 1, 1, 1, 2, 1.0, None, 12),
    )


def test_top_merchants_keep_top_10_and_break_ties_by_code_point(ask):
    tied_purchases = [f"A 01-01 Fuel -1 M{i}" for i in range(1, 12)]
    top_df = ask(
        "top_merchants",
        **make_purchase_inputs(
            *tied_purchases, "A 01-01 Fuel 1 Z", "A 01-02 Fuel 1 Z", "A 01-01 Fuel 99 -"
        ),
    )
    runners_up = [
        (rank, f"M{i}", -1, 1, 1)
        for rank, i in enumerate([1, 10, 11, 2, 3, 4, 5, 6, 7], 2)
    ]
    expect(top_df.drop("month", "merchant_category"), (1, "Z", 2, 2, 1), *runners_up)


@pytest.mark.parametrize("baskets", [100, 101])
def test_category_cross_sell_rules_require_one_percent_support(ask, baskets):
    fuel_purchases = [f"C{i} 01-01 Fuel 1" for i in range(baskets)]
    tables = make_purchase_inputs(
        *fuel_purchases, "C0 01-01 Travel 1", "C1 01-01 Dining 0", "empty 01-01 Fuel -1"
    )
    rules = [("Fuel", "Travel", 1, 0.01, 1.0), ("Travel", "Fuel", 1, 1.0, 1.0)]
    expect(
        ask("category_cross_sell_rules", **tables), *(rules if baskets == 100 else [])
    )


def test_dominant_by_count_breaks_ties_by_name_not_spend(ask):
    tables = make_purchase_inputs(
        *["A 01-01 Travel 50", "A 01-01 Fuel -1"] * 2, "A 01-01 Dining 999"
    )
    expect(ask("dominant_by_count", **tables), ("A", "2025-01", "Fuel", 2, 0.4))


def test_activity_cohorts(ask):
    tables = make_purchase_inputs(
        "A 01-01 Fuel 1",
        "B 01-01 Fuel 2",
        "A 03-01 Travel 4",
        "A 03-01 Fuel 3",
        "C 03-01 Fuel 8",
    )
    expect(
        ask("activity_cohorts", **tables),
        ("2025-01", "Fuel", "2025-01", 2, 2, 3, 1.0),
        ("2025-01", "Fuel", "2025-03", 1, 0, 7, 0.5),
        ("2025-03", "Fuel", "2025-03", 1, 1, 8, 1.0),
    )


def test_stream_feed_quality_alerts_only_above_five_percent_invalid_rows(ask):
    end_of_may = JUNE - timedelta(microseconds=1)
    txns = [txn("T1", arrived=end_of_may)] * 19 + [
        txn("T2", "nobody", amount="NA", arrived=end_of_may)
    ]
    txns += [txn("T1", arrived=JUNE)] * 18 + [
        txn("T3", category="", day="?", arrived=JUNE)
    ]
    expect(
        ask("stream_feed_quality", card_txns=txns, card_customers=[customer("C1")]),
        (date(2025, 5, 31), 20, 1, 0, 0, 0, False),
        (date(2025, 6, 1), 19, 0, 0, 1, 0, True),
    )


def test_stream_warehouse_load_processes_only_first_upload_per_file_name(ask):
    files = [
        [make_gold_line("late")],
        [make_gold_line("first")] * 2,
        [make_gold_line("tied")],
        [make_gold_line("failed"), ""],
        [make_gold_line("mended")],
    ]
    loaded_df = ask(
        "stream_warehouse_load",
        **make_upload_inputs(*files, names="aaabb", days=[9, 0, 0, 0, 9]),
    )
    assert rows(loaded_df, "file_name", "line_no", "customer_id") == [
        ("a.csv", 2, "first"),
        ("a.csv", 3, "first"),
    ]
