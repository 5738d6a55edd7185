"""Streaming load of staged uploads into the warehouse.

The stream has one row per upload, emitted after the upload's lines are stored, so a batch never
sees a partial file. Files are deduplicated by name alone: only the first upload of a name is
processed, even if it fails validation or a later upload has different content.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from spendcells.operators.checks import require_equal
from spendcells.operators.dedupe import first_per_key
from spendcells.sources.inputs import read_input
from spendcells.sources.keyed_table import KeyedTable
from spendcells.sources.scratch import scratch, get_work_folder
from spendcells.sources.table import Table
from spendcells.streaming.inbox import for_each_batch, read_inbox, replay, start
from spendcells.warehouse.stage import (
    UPLOAD_ORDER,
    Stage,
    validate_uploads,
    join_lines_to_uploads,
)
from spendcells.warehouse.target import TABLE_NAME, TARGET_SCHEMA


def get_streamed_table(spark: SparkSession, root: str) -> Table:
    """Return the typed warehouse table that the stream writes to."""
    return Table(
        spark,
        f"{root}/{TABLE_NAME}",
        f"file_name string, line_no bigint, {TARGET_SCHEMA}",
    )


def get_seen_files_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table of seen file names and the batch each first appeared in. ``faulty`` files were not loaded."""
    validation_fields = "data_lines bigint, faulty boolean, first_bad_line bigint"
    schema = f"file_name string, upload_id bigint, batch string, {validation_fields}"
    return KeyedTable(spark, f"{root}/considered_files", schema, key=["file_name"])


def start_warehouse_load(
    spark: SparkSession,
    root: str,
    inbox: str,
    read_lines: Callable[[], DataFrame],
    interval: str | None = None,
) -> StreamingQuery:
    """Append each new, valid file to the table. ``read_lines`` returns the currently staged lines."""
    table = get_streamed_table(spark, root)
    seen_files = get_seen_files_table(spark, root)
    table.create_if_absent()

    def process_batch(uploads: DataFrame, label: str) -> None:
        deduped = first_per_key(
            uploads.select("file_name", *UPLOAD_ORDER), ["file_name"], UPLOAD_ORDER
        )
        with scratch(spark) as store:
            new_files = store(
                deduped.join(
                    seen_files.read().where(col("batch") != label),
                    "file_name",
                    "left_anti",
                )
            )
            parsed = Stage.of_lines(uploads, read_lines()).parse(new_files, store)
            seen_files.append(
                validate_uploads(new_files, parsed).withColumn("batch", lit(label)),
                label,
            )
            valid_files = seen_files.read().where(
                (col("batch") == label) & ~col("faulty")
            )
            table.append(
                join_lines_to_uploads(
                    parsed, valid_files.select("upload_id", "file_name")
                ),
                label,
            )

    return start(
        for_each_batch(read_inbox(spark, inbox, "stage_uploads"), process_batch),
        f"{root}/checkpoint",
        interval,
    )


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the uploads into an empty warehouse, verify that a rerun is a no-op, and return the table."""
    root = get_work_folder(spark)
    table = get_streamed_table(spark, root)

    def start_job(inbox: str) -> StreamingQuery:
        return start_warehouse_load(
            spark, root, inbox, lambda: read_input(spark, data_dir, "stage_lines")
        )

    inbox = replay(
        read_input(spark, data_dir, "stage_uploads"), "uploaded_at", root, start_job
    )
    writes_before = {"writes": table.labels()}
    start_job(inbox).awaitTermination()
    require_equal("run without new files", {"writes": table.labels()}, writes_before)
    return table.read()
