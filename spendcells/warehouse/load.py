"""Atomic, exactly-once loading of staged files.

A run writes its decisions, rows and log entries, in that order, under one label. A failure before
the rows are committed has no effect on later runs. After a failure between the commit and the log
write, the next run first backfills the missing log entries from the stored decisions.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    monotonically_increasing_id,
)

from spendcells.functions.dates import to_utc_ntz, timestamp_ntz
from spendcells.functions.numbers import to_money, null_to_zero
from spendcells.operators.checks import DrillStop, measure, require_equal, require_zero
from spendcells.sources import files
from spendcells.sources.inputs import INPUT_SCHEMAS, read_input
from spendcells.sources.scratch import scratch, get_work_folder
from spendcells.sources.table import Audit, Table
from spendcells.warehouse.stage import (
    FILE_IDENTITY_COLUMNS,
    ClassifiedUploads,
    Stage,
    get_successful_loads,
)
from spendcells.warehouse.target import TABLE_NAME, TARGET_SCHEMA

LOG_STATUS = {
    "loaded": "LOADED",
    "failed": "LOAD_FAILED",
    "repeat": "LOAD_SKIPPED",
    "already_loaded": "LOAD_SKIPPED",
}
_DECISION_SCHEMA = (
    "upload_id bigint, export_id bigint, file_name string, file_checksum string, uploaded_at timestamp_ntz, "
    "decision string, rows_loaded bigint, rows_parsed bigint, first_bad_line bigint, decided_at timestamp_ntz"
)
_ROW_SCHEMA = f"upload_id bigint, line_no bigint, {TARGET_SCHEMA}"


class Warehouse:
    """The typed warehouse table and its load log under ``root``. Both start empty if they don't exist."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, table_name: str = TABLE_NAME
    ):
        self.spark = spark
        self.root = get_work_folder(spark, root)
        self.table_name = table_name
        self.table = Table(spark, f"{self.root}/{table_name}", _ROW_SCHEMA)
        self.log = Table(spark, f"{self.root}/load_log", INPUT_SCHEMAS["load_log"])
        self.decisions = Table(spark, f"{self.root}/load_decisions", _DECISION_SCHEMA)

    def stage(self, folder: str, multiline: bool = False) -> Stage:
        """Create a stage from the folder, reusing the checksums of previously seen, unchanged files."""
        return Stage.of_folder(self.spark, folder, multiline, self.decisions.read())

    def loaded_uploads(self) -> DataFrame:
        """Return the load decisions for uploads whose rows should be in the table."""
        committed_runs = sorted(self.table.labels() & self.decisions.labels())
        return self.decisions.read(committed_runs).where(col("decision") == "loaded")

    def load(
        self, stage: Stage, on_written: Callable[[], None] | None = None
    ) -> dict[str, int]:
        """Load the stage's new, valid files and return the ``new_rows`` and ``failed_files`` counts.

        ``on_written`` is called after the rows are committed and before they are logged.
        """
        with self._run() as run_id, scratch(self.spark) as store:
            classified, metrics = self._decide(
                stage.examine(self.log.read(), self.table_name, store), run_id
            )
            if metrics["new_rows"]:
                self.table.append(
                    classified.rows(),
                    run_id,
                    _make_row_count_audit(metrics["new_rows"]),
                )
            if on_written:
                on_written()
            self._log(classified.decisions, run_id)
            return metrics

    def reload(self, stage: Stage) -> dict[str, int]:
        """Overwrite the table with the stage's files (full refresh). Any invalid file leaves the table unchanged."""
        with self._run() as run_id, scratch(self.spark) as store:
            classified, metrics = self._decide(
                stage.examine(self.log.read().limit(0), self.table_name, store), run_id
            )
            require_zero("refusing to reload", failed_files=metrics["failed_files"])
            self.table.replace(
                classified.rows(), run_id, _make_row_count_audit(metrics["new_rows"])
            )
            self._log(classified.decisions, run_id)
            return metrics

    @contextmanager
    def _run(self) -> Iterator[str]:
        """Acquire the exclusive lock, backfill missing log entries, and yield a run ID to label writes with."""
        with files.exclusive(self.spark, f"{self.root}/lock"):
            self.table.create_if_absent()
            self._log_unlogged_runs()
            yield files.generate_unique_name("load")

    def _decide(
        self, classified: ClassifiedUploads, run_id: str
    ) -> tuple[ClassifiedUploads, dict[str, int]]:
        timestamped = classified.decisions.withColumn(
            "decided_at", to_utc_ntz(current_timestamp())
        )
        decisions = self.decisions.append(timestamped, run_id)
        failed_count = count_if(col("decision") == "failed")
        metrics = measure(
            decisions,
            new_rows=null_to_zero(F.sum("rows_loaded")),
            failed_files=failed_count,
        )
        return ClassifiedUploads(decisions, classified.parsed), metrics

    def _log_unlogged_runs(self) -> None:
        if unlogged_runs := self.table.labels() - self.log.labels():
            for run_id in unlogged_runs & self.decisions.labels():
                self._log(self.decisions.read([run_id]), run_id)

    def _log(self, decisions: DataFrame, run_id: str) -> None:
        max_load_id = null_to_zero(self.log.read().agg(F.max("load_id")).scalar())
        entries = decisions.replace(LOG_STATUS, subset="decision").select(
            (max_load_id + 1 + monotonically_increasing_id()).alias("load_id"),
            lit(self.table_name).alias("table_name"),
            *FILE_IDENTITY_COLUMNS,
            col("decided_at").alias("last_load_time"),
            col("rows_loaded").alias("row_count"),
            col("rows_parsed").alias("row_parsed"),
            col("decision").alias("status"),
        )
        self.log.append(entries, run_id)


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stage into an empty warehouse, verify that a second load adds no rows, and return the table."""
    warehouse = _create_warehouse_with_input_log(spark, data_dir)
    stage = Stage.of_inputs(spark, data_dir)
    warehouse.load(stage)
    require_zero("second load", new_rows=warehouse.load(stage)["new_rows"])
    return warehouse.table.read()


def warehouse_load_resume(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-06-15 00:00:00"
) -> DataFrame:
    """Simulate a failure between writing and logging, rerun the load, and report rows and log entries per file.

    An initial load of the uploads before ``cutoff`` completes normally.
    """
    warehouse = _create_warehouse_with_input_log(spark, data_dir)
    stage = Stage.of_inputs(spark, data_dir)

    def inject_failure() -> None:
        raise DrillStop("rows are written but not logged")

    warehouse.load(stage.where(col("uploaded_at") < timestamp_ntz(cutoff)))
    with suppress(DrillStop):
        warehouse.load(stage, on_written=inject_failure)
    warehouse.load(stage)

    totals = (
        warehouse.table.read()
        .groupBy("upload_id")
        .agg(count("*").alias("rows"), F.sum("spend").alias("spend"))
    )
    log_counts = (
        get_successful_loads(warehouse.log.read(), warehouse.table_name)
        .groupBy(*FILE_IDENTITY_COLUMNS)
        .count()
    )
    uploads = (
        warehouse.decisions.read()
        .where(col("decision") == "loaded")
        .select("upload_id", *FILE_IDENTITY_COLUMNS)
        .distinct()
    )
    return (
        uploads.join(totals, "upload_id", "left")
        .join(log_counts, list(FILE_IDENTITY_COLUMNS), "left")
        .select(
            "upload_id",
            null_to_zero("rows").alias("table_rows"),
            to_money(null_to_zero("spend")).alias("net_spend"),
            null_to_zero("count").alias("loaded_entries"),
        )
    )


def _make_row_count_audit(expected_rows: int) -> Audit:
    """Build an audit that checks the written row count against the count that will be logged."""
    return lambda written: require_equal(
        "load", {"rows": written.count()}, {"rows": expected_rows}
    )


def _create_warehouse_with_input_log(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse(spark)
    warehouse.log.replace(read_input(spark, data_dir, "load_log"))
    return warehouse
