"""Tests for the batch job: failure conditions, state after a failure, and resuming."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from spendcells.operators.checks import CheckFailed, DrillStop
from spendcells.plans.export import export_gold, read_export
from spendcells.plans.gate import validate
from spendcells.plans.gold import get_stored_gold_totals
from spendcells.plans.job import JobConfig, get_latest_outcomes, run_job
from spendcells.plans.lake import Lake
from spendcells.plans.runs import read_outputs
from spendcells.quality.expectations import Expectations
from spendcells.queries import QUERIES
from spendcells.schema import CUSTOMER_COLUMNS, TXN_COLUMNS
from tests.helpers import build_test_lake, customer, rows, txn, write_csv_file

TXNS = [
    txn("T1"),
    txn("T1"),
    txn("T2", category="Travel", amount="30"),
    txn("T3", category=" fuel", amount="NA"),
]


@pytest.fixture
def config(tmp_path):
    return JobConfig(
        root=str(tmp_path / "lake"),
        namespace="job_test",
        customers_path=write_csv_file(
            tmp_path / "customers.csv", CUSTOMER_COLUMNS, [customer("C1", ' A, "B" ')]
        ),
        transactions_path=write_csv_file(tmp_path / "txns.csv", TXN_COLUMNS, TXNS),
    )


@pytest.fixture
def lake(spark, config):
    return Lake(spark, config.root)


def make_failing_callback(failing_task: str):
    def fail_on_task(task: str) -> None:
        if task == failing_task:
            raise DrillStop(task)

    return fail_on_task


def test_rerun_overwrites_tables_and_export(spark, config, lake):
    run_job(spark, config)
    assert rows(spark.table("job_test.silver_rejects")) == [
        (*TXNS[3][:6], "unparseable_amount")
    ]
    for name, output_df in read_outputs(lake).items():
        if name != "gold_export":
            assert spark.table(f"job_test.{name}").dtypes == output_df.dtypes

    write_csv_file(Path(config.transactions_path), TXN_COLUMNS, TXNS[:1])
    run_job(spark, config)
    expected = [
        ("C1", ' A, "B" ', "Gold", "18-25", "2025-01", "Fuel", 1, 10, 10, 1.0, 1)
    ]
    assert (
        rows(read_export(lake)) == rows(spark.table("job_test.gold_cells")) == expected
    )
    assert spark.table("job_test.silver_rejects").count() == 0


def test_failed_validation_reports_all_checks_and_keeps_previous_export(
    spark, config, lake
):
    run_job(spark, config)
    write_csv_file(Path(config.transactions_path), TXN_COLUMNS, TXNS[:1])
    with pytest.raises(CheckFailed) as exc_info:
        run_job(spark, replace(config, strict=True))
    assert set(exc_info.value.failures) == {
        "four_categories",
        "id_range",
        "customer_mix",
    }
    assert lake.validation.read().count() == 13
    assert [outcome.status for outcome in get_latest_outcomes(lake)] == [
        "succeeded"
    ] * 4 + ["failed", "skipped"]
    assert read_export(lake).count() == spark.table("job_test.gold_cells").count() == 2


def test_resume_reruns_only_incomplete_tasks(spark, config, lake):
    with pytest.raises(DrillStop):
        run_job(spark, config, on_written=make_failing_callback("gold"))
    assert not any(Path(lake.export_dir).iterdir())
    versions_before_resume = [
        table.version() for table in (lake.bronze_transactions, lake.survivors)
    ]
    outcomes = run_job(spark, config, resume=True)
    assert [outcome.attempt for outcome in outcomes] == [1, 1, 1, 2, 2, 2]
    assert [
        table.version() for table in (lake.bronze_transactions, lake.survivors)
    ] == versions_before_resume
    assert lake.gold.read().count() == read_export(lake).count() == 2
    assert run_job(spark, config, resume=True) == outcomes


def test_resume_preserves_original_first_task(spark, config):
    with pytest.raises(DrillStop):
        run_job(
            spark,
            replace(config, first_task="export"),
            on_written=make_failing_callback("export"),
        )
    assert run_job(spark, config, resume=True) == [(1, 2, 6, "export", "succeeded")]


def test_lock_prevents_concurrent_runs(spark, config, lake):
    with lake.lock(), pytest.raises(FileExistsError):
        run_job(spark, config)
    assert get_latest_outcomes(lake) == []


def test_validation_detects_corruption_in_every_layer(spark, config, lake):
    run_job(spark, config)
    lake.silver_customers.append(lake.silver_customers.read())
    lake.survivors.append(lake.survivors.read().where("txn_id = 'T1'"))
    lake.gold.replace(
        lake.gold.read().withColumns({"is_dominant": lit(0), "spend_share": lit(0.4)})
    )
    with pytest.raises(CheckFailed) as exc_info:
        validate(lake)
    blocking_checks = (
        "customers_unique",
        "txns_unique",
        "stages_close",
        "gold_closes",
        "shares_sum",
        "one_dominant",
    )
    assert exc_info.value.failures == dict.fromkeys(blocking_checks, "found 1")


def test_unknown_expected_total_name_raises(lake):
    with pytest.raises(ValueError, match="gold_rowz"):
        validate(lake, Expectations(exact_totals={"gold_rowz": 1}))


def test_incomplete_gold_table_is_not_exported(spark):
    lake = build_test_lake(spark, TXNS, [customer("C1")])
    lake.gold.replace(lake.gold.read().where("is_dominant = 1"))
    with pytest.raises(CheckFailed, match="refusing to export"):
        export_gold(lake)
    assert not Path(lake.export_dir).exists()


@pytest.mark.parametrize(("city", "is_split"), [("Town", True), ("Two\nlines", False)])
def test_single_file_export_ignores_row_limit_and_is_splittable_unless_multiline(
    spark, configure, city, is_split
):
    lake = build_test_lake(spark, TXNS, [customer("C1", city)])
    configure(
        {
            "spark.sql.files.maxRecordsPerFile": "1",
            "spark.sql.files.maxPartitionBytes": "200",
        }
    )
    export_gold(lake, single_file=True)
    exported_df = read_export(Lake(spark, lake.root))
    assert (
        len(exported_df.inputFiles()) == 1
        and rows(exported_df, "city") == [(city,)] * 2
    )
    assert (exported_df.rdd.getNumPartitions() > 1) == is_split


def test_validation_reuses_audit_metrics_for_unchanged_data(
    spark, config, lake, monkeypatch
):
    run_job(spark, config)
    for function_path in ("silver.key_totals", "silver.measure", "gold.gold_totals"):
        monkeypatch.delattr(f"spendcells.plans.{function_path}")
    assert get_stored_gold_totals(lake, lake.gold.read())["months_of_unusual_size"] == 1
    assert rows(validate(lake).where("blocking AND status = 'FAIL'")) == []


def test_querying_unbuilt_layer_raises_instead_of_returning_empty_result(spark, config):
    with pytest.raises(DrillStop):
        run_job(spark, config, on_written=make_failing_callback("silver"))
    with pytest.raises(FileNotFoundError, match="gold_cells has never been written"):
        QUERIES["switcher_count"](spark, config.root)


def test_data_quality_queries_report_issues_after_failed_run(spark, config):
    with pytest.raises(CheckFailed):
        run_job(spark, replace(config, strict=True))
    assert rows(
        QUERIES["duplicate_txn_report"](spark, config.root), "txn_id", "extra_rows"
    ) == [("T1", 1)]
    assert rows(QUERIES["silver_rejects"](spark, config.root), "txn_id", "reason") == [
        ("T3", "unparseable_amount")
    ]
    padded_columns_df = QUERIES["raw_column_profile"](spark, config.root).where(
        "padded_values > 0"
    )
    assert rows(padded_columns_df, "column_name") == [("city",), ("merchant_category",)]
