"""Tests for the Bronze, Silver and Gold layers on hand-computed cases, and for the audit checks on each write."""

import hashlib
from decimal import Decimal
from pathlib import Path

import pytest

from spendcells.operators.checks import CheckFailed
from spendcells.plans.bronze import (
    CUSTOMERS_FEED,
    TRANSACTIONS_FEED,
    write_raw_feed,
    ingest_feed,
)
from spendcells.plans.lake import Lake
from spendcells.plans.layers import load_bronze, load_gold, load_silver
from spendcells.plans.silver import (
    accepted,
    deduplicate_and_validate,
    read_rejects,
    select_rejects,
    write_silver,
)
from spendcells.queries import QUERIES
from spendcells.schema import CUSTOMER_COLUMNS, REJECT_REASONS
from tests.helpers import (
    assert_same_rows,
    build_test_lake,
    customer,
    create_input_df,
    build_gold_df,
    get_physical_plan,
    rows,
    txn,
)
from tests.odd_inputs import make_edge_case_tables


@pytest.mark.parametrize(
    ("query", "feed"),
    [
        (QUERIES["bronze_customers"], CUSTOMERS_FEED),
        (QUERIES["bronze_transactions"], TRANSACTIONS_FEED),
    ],
)
def test_ingestion_preserves_values_except_empty_strings(
    spark, odd_data, tmp_path, query, feed
):
    expected = []
    for row in make_edge_case_tables()[feed.input_name]:
        values = [value or None for value in row[: len(feed.columns)]]
        digest = hashlib.sha256(
            "||".join(value or "" for value in values).encode()
        ).hexdigest()
        expected.append((*values, feed.file_name, digest))
    for _ in range(2):
        bronze_df = query(spark, odd_data, str(tmp_path))
        assert_same_rows(
            bronze_df.dropna(subset="_ingested_at").drop("_ingested_at").collect(),
            expected,
        )


def test_feed_with_missing_part_file_is_not_ingested(spark):
    lake = Lake(spark)
    write_raw_feed(
        lake,
        TRANSACTIONS_FEED,
        create_input_df(
            spark, "card_txns", [txn(f"T{n}") for n in range(4)]
        ).repartition(2),
    )
    feed_dir = Path(lake.raw_dir, TRANSACTIONS_FEED.file_name)
    next(feed_dir.glob("part-*.csv")).unlink()
    with pytest.raises(CheckFailed, match="rows is 2, expected 4"):
        ingest_feed(TRANSACTIONS_FEED, str(feed_dir), lake.bronze_transactions)
    assert lake.bronze_transactions.version().number == 0


def test_ingesting_external_file_warns_about_malformed_lines(spark, tmp_path, caplog):
    # The line with missing fields is synthetic, added for this test.
    path = tmp_path / "customers.csv"
    path.write_bytes(b'id,city,card,age\r\nC1,"two\nlines",Gold,18-25\r\nC2,short\r\n')
    bronze_df = ingest_feed(
        CUSTOMERS_FEED, str(path), Lake(spark).bronze_customers, multiline=True
    )
    assert rows(bronze_df, *CUSTOMER_COLUMNS) == [
        customer("C1", "two\nlines"),
        ("C2", "short", None, None),
    ]
    assert "1 lines of" in caplog.text


def test_deduplication_runs_before_validation(spark):
    txns = [
        *[txn("as text", amount=amount) for amount in ("9.00", "10.00")],
        *[txn("bad copy wins", day=day) for day in ("2025-01-05", None)],
        *[
            txn(None, merchant=merchant, amount=amount)
            for merchant, amount in (("M2", "1"), ("M1", "-2.005"))
        ],
    ]
    validated_df = deduplicate_and_validate(
        create_input_df(spark, "card_txns", txns),
        create_input_df(spark, "card_customers", [customer("C1")]),
    )
    assert rows(accepted(validated_df), "txn_id", "amount") == [
        (None, Decimal("-2.01")),
        ("as text", 10),
    ]
    assert rows(select_rejects(validated_df), "txn_id", "reason") == [
        ("bad copy wins", "unparseable_date")
    ]


def test_rejected_rows_keep_raw_values_and_first_reject_reason(spark):
    txns = [
        txn("T1", "c1", "soon", category="Pets", amount="NA"),
        txn("T2", "C1", "soon", category="Pets", amount="NA"),
        txn("T3", "C1", "soon", category="Pets", amount=" 1e1 "),
        txn("T4", "C1", "soon", category=" FUEL", amount=" 1e1 "),
    ]
    lake = build_test_lake(spark, txns, [customer("C1")])
    assert rows(read_rejects(lake)) == [
        (*row[:6], reason) for row, reason in zip(txns, REJECT_REASONS)
    ]


def test_gold_handles_ties_refunds_and_zero_totals(spark):
    purchases = [
        ("tie", "2025-01", "Travel", 5),
        ("tie", "2025-01", "Dining", 8),
        ("tie", "2025-01", "Dining", -3),
        ("zero", "2025-01", "Apparel", -4),
        ("zero", "2025-01", "Health", 4),
        ("refunds", "2025-01", "Apparel", -3),
        ("refunds", "2025-01", "Fuel", -1),
    ]
    columns = (
        "customer_id",
        "merchant_category",
        "txns",
        "spend",
        "customer_month_spend",
        "spend_share",
        "is_dominant",
    )
    assert rows(build_gold_df(spark, purchases), *columns) == [
        ("refunds", "Apparel", 1, -3, -4, 0.75, 0),
        ("refunds", "Fuel", 1, -1, -4, 0.25, 1),
        ("tie", "Dining", 2, 5, 10, 0.5, 1),
        ("tie", "Travel", 1, 5, 10, 0.5, 0),
        ("zero", "Apparel", 1, -4, 0, None, 0),
        ("zero", "Health", 1, 4, 0, None, 1),
    ]


@pytest.mark.parametrize(
    "broken", [lambda df: df, lambda df: df.limit(1)], ids=["keeps copies", "loses ids"]
)
def test_silver_is_not_published_unless_row_counts_reconcile(
    spark, monkeypatch, broken
):
    monkeypatch.setattr("spendcells.plans.silver.survivors", broken)
    lake = Lake(spark)
    txns_df = create_input_df(spark, "card_txns", [txn("T1"), txn("T1"), txn("T2")])
    with pytest.raises(CheckFailed, match="bronze_rows"):
        write_silver(
            lake, txns_df, create_input_df(spark, "card_customers", [customer("C1")])
        )
    assert lake.survivors.version().number == 0


def test_gold_is_not_published_if_duplicate_customer_causes_join_fanout(spark):
    with pytest.raises(CheckFailed) as exc_info:
        build_test_lake(spark, [txn("T1")], [customer("C1"), customer("C1", "Port")])
    assert set(exc_info.value.failures) == {"shares_sum", "one_dominant"}


def test_stored_lake_tables_match_results_computed_from_inputs(
    spark, odd_data, tmp_path
):
    QUERIES["medallion_run"](spark, odd_data, str(tmp_path))
    for load_layer in (load_bronze, load_silver, load_gold):
        stored_df = load_layer(spark, str(tmp_path))
        assert "Exchange" not in get_physical_plan(stored_df)
        assert_same_rows(stored_df.collect(), load_layer(spark, odd_data).collect())
    for query in (QUERIES["refund_impact"], QUERIES["approx_amount_quantiles"]):
        assert rows(query(spark, str(tmp_path))) == rows(query(spark, odd_data))
