"""Upsert re-exported files so that the latest upload replaces a customer-month instead of duplicating it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from spendcells.functions.dates import timestamp_ntz
from spendcells.operators.checks import require_zero
from spendcells.operators.joins import join_null_safe
from spendcells.schema import CELL_KEY, CUSTOMER_MONTH_KEY, GOLD_COLUMNS
from spendcells.sources.keyed_table import KeyedTable
from spendcells.sources.scratch import scratch, get_work_folder
from spendcells.warehouse.stage import UPLOAD_ORDER, classify_input_uploads
from spendcells.warehouse.target import TARGET_SCHEMA


def get_latest_cells(df: DataFrame) -> DataFrame:
    """Deduplicate loaded lines to one row per cell. ``df`` must include the upload ID and timestamp.

    Each customer-month is taken entirely from the latest upload that contains it. Within that upload,
    the last line for each cell is kept.
    """
    upload_version = struct(*UPLOAD_ORDER)
    value_columns = [name for name in GOLD_COLUMNS if name not in CELL_KEY]
    last_line = F.max(struct(*UPLOAD_ORDER, "line_no", *value_columns))
    cells_df = (
        df.groupBy(*CELL_KEY).agg(last_line.alias("line")).select(*CELL_KEY, "line.*")
    )
    return join_null_safe(
        cells_df,
        _get_latest_upload(df, "newest"),
        CUSTOMER_MONTH_KEY,
        "left_semi",
        upload_version == col("newest"),
    )


def get_current_cells_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the warehouse table that stores one row per cell, along with its source upload."""
    schema = f"{TARGET_SCHEMA}, upload_id bigint, uploaded_at timestamp_ntz"
    return KeyedTable(spark, path, schema, ["month"], key=CUSTOMER_MONTH_KEY)


def merge_uploads(table: KeyedTable, df: DataFrame) -> int:
    """Upsert the result of ``get_latest_cells(df)`` and return the number of rows written.

    A customer-month is replaced in full, and only by an upload newer than the stored one, so the
    merge is idempotent and batches can arrive in any order.
    """
    is_stale = col("stored") >= struct(*UPLOAD_ORDER)
    stored_uploads_df = _get_latest_upload(table.lookup(df), "stored")
    with scratch(table.spark) as materialize:
        updates_df = materialize(
            join_null_safe(
                get_latest_cells(df),
                stored_uploads_df,
                CUSTOMER_MONTH_KEY,
                "left_anti",
                is_stale,
            )
        )
        if rows_written := updates_df.count():
            table.update(updates_df, updates_df)
        return rows_written


def warehouse_upsert(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-06-15 00:00:00"
) -> DataFrame:
    """Merge the loadable uploads before ``cutoff``, then the rest, and return the table.

    The second merge is repeated to verify that it is idempotent.
    """
    lines_df = classify_input_uploads(spark, data_dir).rows("uploaded_at")
    is_before_cutoff = col("uploaded_at") < timestamp_ntz(cutoff)
    table = get_current_cells_table(spark, f"{get_work_folder(spark)}/current_cells")
    merge_uploads(table, lines_df.where(is_before_cutoff))
    merge_uploads(table, lines_df.where(~is_before_cutoff))
    require_zero(
        "repeated merge",
        changed_rows=merge_uploads(table, lines_df.where(~is_before_cutoff)),
    )
    return table.read().select(*GOLD_COLUMNS, "upload_id")


def _get_latest_upload(df: DataFrame, alias: str) -> DataFrame:
    return df.groupBy(*CUSTOMER_MONTH_KEY).agg(
        F.max(struct(*UPLOAD_ORDER)).alias(alias)
    )
