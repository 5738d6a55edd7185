"""End-to-end CLI tests, from raw CSV files to query results."""

from datetime import datetime

import pytest

from spendcells.cli import main
from spendcells.plans.export import SINGLE_FILE_NAME, read_export
from spendcells.plans.lake import Lake
from spendcells.schema import CUSTOMER_COLUMNS, TXN_COLUMNS
from spendcells.warehouse.load import Warehouse
from tests.helpers import customer, rows, txn, write_csv_file, write_table
from tests.standard_feed import (
    DISAGREEING_CUSTOMERS,
    SWITCHING_CUSTOMERS,
    EXPECTED_TOTALS,
    customer_name,
    make_standard_customers,
    make_standard_transactions,
)


@pytest.fixture
def run(spark):
    return lambda *args: main(list(map(str, args)), spark)


@pytest.fixture
def small_lake(run, tmp_path):
    """Build a lake with one valid transaction and one that references a not-yet-loaded customer."""
    root = tmp_path / "lake"
    write_csv_file(root / "raw/customers.csv", CUSTOMER_COLUMNS, [customer("C1")])
    write_csv_file(
        root / "raw/card_txns.csv",
        TXN_COLUMNS,
        [txn("T1"), txn("T2", "C2", amount="7")],
    )
    assert run("run", "--root", root) == 0
    return root


def read_exported_rows(spark, root) -> list[tuple]:
    return rows(
        read_export(Lake(spark, str(root))), "customer_id", "city", "txns", "spend"
    )


def test_standard_feed_passes_strict_run_with_expected_results(spark, run, tmp_path):
    root = tmp_path / "lake"
    warehouse_dir = tmp_path / "warehouse"
    output_dir = tmp_path / "answers"
    write_csv_file(
        root / "raw/customers.csv", CUSTOMER_COLUMNS, make_standard_customers()
    )
    write_csv_file(
        root / "raw/card_txns.csv", TXN_COLUMNS, make_standard_transactions()
    )
    expect_args = [f"{name}={value}" for name, value in EXPECTED_TOTALS.items()]
    assert (
        run(
            "run", "--root", root, "--strict", "--single-file", "--expect", *expect_args
        )
        == 0
    )
    assert [path.name for path in (root / "export").glob("[!.]*")] == [SINGLE_FILE_NAME]

    for _ in range(2):
        assert (
            run("load", "--warehouse", warehouse_dir, "--stage", root / "export") == 0
        )
    warehouse = Warehouse(spark, str(warehouse_dir))
    assert warehouse.table.read().count() == 48_000
    assert rows(warehouse.log.read(), "status", "row_count") == [
        ("LOADED", 48_000),
        ("LOAD_SKIPPED", 0),
    ]

    def read_result_column(name: str, column: str) -> list:
        return [
            value
            for (value,) in rows(spark.read.parquet(str(output_dir / name)), column)
        ]

    assert run("answer", "--warehouse", warehouse_dir, "--out", output_dir) == 0
    assert read_result_column("switcher_count", "customers_who_switched") == [300]
    assert read_result_column("switchers_first_last", "customer_id") == list(
        map(customer_name, SWITCHING_CUSTOMERS)
    )
    assert read_result_column("always_disagreeing_customers", "customer_id") == list(
        map(customer_name, DISAGREEING_CUSTOMERS)
    )
    assert len(read_result_column("dominant_by_spend", "month")) == 12_000
    assert (
        sum(read_result_column("customer_category_share", "months_present")) == 48_000
    )


def test_run_fails_on_expected_total_mismatch(run, small_lake, caplog):
    assert (
        run(
            "run",
            "--root",
            small_lake,
            "--first-task",
            "validation",
            "--expect",
            "gold_rows=2",
        )
        == 1
    )
    assert "exact_gold_rows found 1" in caplog.text


def test_export_includes_merged_files(spark, run, small_lake, tmp_path):
    txns_path = write_csv_file(
        tmp_path / "july.csv",
        TXN_COLUMNS,
        [txn("T1"), txn("T3", amount="5"), ("T4", "short")],
    )
    customers_path = write_csv_file(
        tmp_path / "new.csv", CUSTOMER_COLUMNS, [customer("C1", "Port"), customer("C2")]
    )
    for _ in range(2):
        assert (
            run(
                "merge-transactions",
                "--root",
                small_lake,
                "--files",
                txns_path,
                "--delivery",
                "july",
            )
            == 0
        )
    assert run("merge-customers", "--root", small_lake, "--files", customers_path) == 0
    assert run("compact", "--root", small_lake) == 0
    assert run("run", "--root", small_lake, "--first-task", "validation") == 0
    assert read_exported_rows(spark, small_lake) == [
        ("C1", "Port", 2, 15),
        ("C2", "Town", 1, 7),
    ]
    assert spark.table("spendcells.bronze_transactions").count() == 4


def test_export_includes_streamed_rows(spark, run, small_lake, tmp_path):
    write_table(
        tmp_path / "inbox/first/rows.parquet",
        "card_txns",
        [txn("T9", arrived=datetime(2025, 2, 1))],
    )
    for job in ("bronze", "gold"):
        assert (
            run("stream", job, "--root", small_lake, "--inbox", tmp_path / "inbox") == 0
        )
    assert run("run", "--root", small_lake, "--first-task", "validation") == 0
    assert read_exported_rows(spark, small_lake) == [("C1", "Town", 2, 20)]
    assert rows(spark.table("spendcells.bronze_transactions"), "txn_id") == [
        ("T1",),
        ("T2",),
        ("T9",),
    ]


def test_rebuild_in_different_format_preserves_merged_deliveries(
    spark, run, small_lake, tmp_path
):
    txns_path = write_csv_file(
        tmp_path / "july.csv", TXN_COLUMNS, [txn("T3", amount="5")]
    )
    assert (
        run(
            "merge-transactions",
            "--root",
            small_lake,
            "--files",
            txns_path,
            "--delivery",
            "july",
        )
        == 0
    )
    assert run("run", "--root", small_lake, "--format", "orc") == 0
    assert read_exported_rows(spark, small_lake) == [("C1", "Town", 2, 15)]
    assert rows(spark.table("spendcells.silver_transactions"), "txn_id") == [
        ("T1",),
        ("T3",),
    ]
    assert all(
        name.endswith(".orc")
        for name in Lake(spark, str(small_lake)).gold.read().inputFiles()
    )


def test_rejects_delivery_name_reused_for_different_files(
    run, small_lake, tmp_path, caplog
):
    for txn_id, exit_code in (("T3", 0), ("T4", 1)):
        txns_path = write_csv_file(tmp_path / "july.csv", TXN_COLUMNS, [txn(txn_id)])
        assert (
            run(
                "merge-transactions",
                "--root",
                small_lake,
                "--files",
                txns_path,
                "--delivery",
                "july",
            )
            == exit_code
        )
    assert "choose a new name" in caplog.text


def test_audit_detects_corrupted_warehouse_table(
    spark, run, small_lake, tmp_path, caplog
):
    warehouse_dir = tmp_path / "warehouse"
    assert run("audit", "--warehouse", warehouse_dir) == 1
    assert run("publish", "--root", small_lake, "--warehouse", warehouse_dir) == 0
    assert run("audit", "--warehouse", warehouse_dir, "--out", tmp_path / "audits") == 0
    history_df = spark.read.parquet(str(tmp_path / "audits/load_history"))
    assert rows(history_df, "recency_rank", "status") == [
        (1, "LOAD_SKIPPED"),
        (2, "LOADED"),
    ]

    table = Warehouse(spark, str(warehouse_dir)).table
    table.append(table.read())
    assert run("audit", "--warehouse", warehouse_dir) == 1
    assert all(
        f"{name} is 1" in caplog.text
        for name in ("miscounted_uploads", "share_violations")
    )


def test_query_runs_against_lake(run, small_lake, capsys):
    assert run("query", "unknown_customer_report", "--data", small_lake) == 0
    assert "C2" in capsys.readouterr().out


def test_merge_requires_existing_lake(run, tmp_path):
    assert (
        run("merge-customers", "--root", tmp_path / "nothing", "--files", tmp_path) == 1
    )
    assert not (tmp_path / "nothing").exists()
