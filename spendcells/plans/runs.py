"""End-to-end job runs on the input tables: a normal run, a strict run, and a failure recovery test."""

from contextlib import suppress
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    nullif,
    sort_array,
    when,
)

from spendcells.functions.numbers import to_money, null_to_zero
from spendcells.operators.checks import CheckFailed, DrillStop
from spendcells.operators.parallel import run_in_parallel
from spendcells.operators.rows import create_literal_df
from spendcells.plans.bronze import CUSTOMERS_FEED, TRANSACTIONS_FEED, write_raw_feed
from spendcells.plans.export import read_export
from spendcells.plans.job import JobConfig, get_latest_outcomes, run_job
from spendcells.plans.lake import Lake
from spendcells.plans.silver import (
    bronze_id_totals,
    read_rejects,
    read_silver,
    get_deduplicated_totals,
)
from spendcells.schema import MONEY_TYPE
from spendcells.sources.inputs import read_input

# Use a separate namespace, since entries in the default one may belong to a scheduled job.
NAMESPACE = "spendcells_adhoc"
# The primary output of each task.
MAIN_OUTPUTS = {
    "bronze": "bronze_transactions",
    "silver": "silver_transactions",
    "gold": "gold_cells",
    "validation": "validation_gate",
    "export": "gold_export",
}
# The monetary column of each output that has one.
SPEND_COLUMNS = {
    "silver_transactions": "amount",
    "gold_cells": "spend",
    "gold_export": "spend",
}
_SUMMARY_SCHEMA = f"output_name string, row_total bigint, net_spend {MONEY_TYPE}"


def read_outputs(lake: Lake) -> dict[str, DataFrame]:
    """Read all job outputs, keyed by name."""
    return {
        "bronze_customers": lake.bronze_customers.read(),
        "bronze_transactions": lake.bronze_transactions.read(),
        "silver_customers": lake.silver_customers.read(),
        "silver_transactions": read_silver(lake),
        "silver_rejects": read_rejects(lake),
        "gold_cells": lake.gold.read(),
        "validation_gate": lake.validation.read(),
        "gold_export": read_export(lake),
    }


def summarize_outputs(lake: Lake) -> DataFrame:
    """Return each output's row count and net spend, if any. The two largest reuse cached metrics to avoid a rescan."""
    silver_totals = get_deduplicated_totals(lake, lake.survivors.read())
    cached_metrics = {
        "bronze_transactions": (bronze_id_totals(lake)["rows"], None),
        "silver_transactions": (
            silver_totals["silver_rows"],
            silver_totals["net_spend"],
        ),
    }

    def summarize_output(name: str, df: DataFrame) -> DataFrame:
        if name in cached_metrics:
            return create_literal_df(
                lake.spark, [(name, *cached_metrics[name])], _SUMMARY_SCHEMA
            )
        return df.agg(
            lit(name).alias("output_name"),
            count("*").alias("row_total"),
            to_money(
                null_to_zero(F.sum(SPEND_COLUMNS[name]))
                if name in SPEND_COLUMNS
                else lit(None)
            ).alias("net_spend"),
        )

    return reduce(
        DataFrame.unionByName,
        [summarize_output(name, df) for name, df in read_outputs(lake).items()],
    )


def medallion_run(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write both inputs as raw CSV files, run the job, and return the row count and net spend of each output."""
    lake = _create_lake_with_raw_files(spark, data_dir, root)
    run_job(spark, JobConfig(lake.root, NAMESPACE))
    return summarize_outputs(lake)


def medallion_run_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job with all checks blocking, and return each task's status even if validation fails."""
    lake = _create_lake_with_raw_files(spark, data_dir)
    try:
        run_job(spark, JobConfig(lake.root, NAMESPACE, strict=True))
    except CheckFailed:
        if not lake.validation.version().number:
            raise
    failed_checks = lake.validation.read().where(col("status") == "FAIL")
    failed_names = failed_checks.agg(
        nullif(array_join(sort_array(collect_list("check_name")), ","), lit(""))
    )
    task = col("task")
    return _get_task_outcomes_df(lake).select(
        "task_no",
        "task",
        "status",
        when(task == "validation", failed_names.scalar()).alias("failed_checks"),
        when(task == "export", _row_count(read_export(lake))).alias("exported_rows"),
    )


def medallion_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure into the Gold task, resume the job, and report which attempt completed each task."""
    lake = _create_lake_with_raw_files(spark, data_dir)
    config = JobConfig(lake.root, NAMESPACE)

    def inject_gold_failure(task: str) -> None:
        if task == "gold":
            raise DrillStop("Gold is written but not recorded")

    with suppress(DrillStop):
        run_job(spark, config, on_written=inject_gold_failure)
    run_job(spark, config, resume=True)

    outputs = read_outputs(lake)
    row_counts = [
        when(col("task") == task, _row_count(outputs[name]))
        for task, name in MAIN_OUTPUTS.items()
    ]
    return _get_task_outcomes_df(lake).select(
        "task_no",
        "task",
        col("attempt").alias("finished_in"),
        coalesce(*row_counts).alias("row_total"),
    )


def _create_lake_with_raw_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> Lake:
    lake = Lake(spark, root)
    with lake.lock():
        run_in_parallel(
            spark,
            lambda: write_raw_feed(
                lake,
                TRANSACTIONS_FEED,
                read_input(spark, data_dir, TRANSACTIONS_FEED.input_name),
                gzip=True,
            ),
            lambda: write_raw_feed(
                lake,
                CUSTOMERS_FEED,
                read_input(spark, data_dir, CUSTOMERS_FEED.input_name),
            ),
        )
    return lake


def _get_task_outcomes_df(lake: Lake) -> DataFrame:
    schema = "run int, attempt int, task_no int, task string, status string"
    return create_literal_df(lake.spark, get_latest_outcomes(lake), schema)


def _row_count(df: DataFrame) -> Column:
    return df.agg(count("*")).scalar()
