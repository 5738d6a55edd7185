"""Warehouse audits: load history, row count reconciliation and consistency checks on the loaded data."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    make_dt_interval,
    when,
)

from spendcells.functions.dates import timestamp_ntz
from spendcells.functions.numbers import money_sum, null_to_zero
from spendcells.operators.checks import require_zero
from spendcells.operators.ranking import argmax_label, with_global_row_number
from spendcells.operators.shares import SHARE_TOLERANCE
from spendcells.schema import CUSTOMER_MONTH_KEY, EXPECTED_CATEGORIES_PER_MONTH
from spendcells.sources.inputs import read_input
from spendcells.warehouse.load import Warehouse
from spendcells.warehouse.stage import classify_input_uploads
from spendcells.warehouse.target import TABLE_NAME


def get_recent_loads(
    load_log: DataFrame, as_of: str, days: int = 7, table_name: str = TABLE_NAME
) -> DataFrame:
    """Return the table's load attempts in the ``days`` up to ``as_of`` (both bounds inclusive), ranked newest first."""
    end_time = timestamp_ntz(as_of)
    is_recent = col("last_load_time").between(
        end_time - make_dt_interval(lit(days)), end_time
    )
    attempts = load_log.where(is_recent & (col("table_name") == table_name)).select(
        "load_id", "file_name", "last_load_time", "row_count", "row_parsed", "status"
    )
    return with_global_row_number(
        attempts, [desc("last_load_time"), desc("load_id")], "recency_rank"
    )


def reconcile_uploads(uploads: DataFrame, loaded_rows: DataFrame) -> DataFrame:
    """Compare each upload's loaded row count with the count declared by its sender, if any."""
    actual_count = null_to_zero("count")
    difference = actual_count - col("declared_rows")
    return uploads.join(
        loaded_rows.groupBy("upload_id").count(), "upload_id", "left"
    ).select(
        "upload_id",
        "file_name",
        actual_count.alias("actual_row_count"),
        col("declared_rows").alias("expected_row_count"),
        difference.alias("difference"),
        (difference == 0).alias("row_count_matches_expected"),
    )


def find_group_size_violations(
    df: DataFrame, expected_size: int = EXPECTED_CATEGORIES_PER_MONTH
) -> DataFrame:
    """Return customer-months without exactly ``expected_size`` rows. Multiple uploads suggest a duplicate load."""
    groups = df.groupBy(*CUSTOMER_MONTH_KEY).agg(
        count("*").alias("category_rows"),
        count_distinct("merchant_category").alias("distinct_categories"),
        count_distinct("upload_id").alias("uploads"),
    )
    return groups.where(col("category_rows") != expected_size)


def share_violations(df: DataFrame) -> DataFrame:
    """Return customer-months whose shares don't sum to 1, or where a row's stated total differs from summed spend."""
    spend_sum = F.sum("spend")
    share_sum = F.sum("spend_share")
    groups = df.groupBy(*CUSTOMER_MONTH_KEY).agg(
        share_sum.cast("decimal(19,6)").alias("share_sum"),
        money_sum("spend").alias("spend_sum"),
        (F.abs(share_sum - 1) > SHARE_TOLERANCE).alias("shares_off"),
        (
            (F.min("customer_month_spend") != spend_sum)
            | (F.max("customer_month_spend") != spend_sum)
        ).alias("total_off"),
    )
    return groups.where(col("shares_off") | col("total_off"))


def find_dominance_violations(df: DataFrame) -> DataFrame:
    """Return customer-months where the dominant flag is missing, set on multiple rows, or on the wrong category."""
    is_flagged = col("is_dominant") == 1
    flagged_count = count_if(is_flagged)
    expected_category = argmax_label("merchant_category", col("spend"))
    violation_type = (
        when(flagged_count == 0, "none_flagged")
        .when(flagged_count > 1, "several_flagged")
        .when(
            F.max(when(is_flagged, col("merchant_category"))) != expected_category,
            "wrong_category",
        )
    )
    groups = df.groupBy(*CUSTOMER_MONTH_KEY).agg(
        flagged_count.alias("flagged_rows"),
        expected_category.alias("expected_category"),
        violation_type.alias("problem"),
    )
    return groups.dropna(subset="problem")


def audit_warehouse(
    warehouse: Warehouse, as_of: str | None = None, days: int = 7
) -> dict[str, DataFrame]:
    """Return all audits of the table and its load log, keyed by name.

    The load history ends at ``as_of`` (UTC), which defaults to now. Each upload's stored row count is
    reconciled with its logged count. Orphaned rows, which match no load, are reported under an upload
    with a null file name and an expected count of zero.
    """
    rows = warehouse.table.require_written().read()
    logged = warehouse.loaded_uploads().select(
        "upload_id", "file_name", col("rows_loaded").alias("declared_rows")
    )
    uploads = logged.join(
        rows.select("upload_id").distinct(), "upload_id", "full"
    ).fillna(0, ["declared_rows"])
    end = as_of or datetime.now(UTC).strftime("%Y-%m-%d %H:%M:%S.%f")
    return {
        "load_history": get_recent_loads(
            warehouse.log.read(), end, days, warehouse.table_name
        ).orderBy("recency_rank"),
        "load_reconciliation": reconcile_uploads(uploads, rows),
        "group_size_offenders": find_group_size_violations(rows),
        "share_violations": share_violations(rows),
        "dominance_violations": find_dominance_violations(rows),
    }


def require_audits_pass(audits: Mapping[str, DataFrame]) -> None:
    """Raise ``CheckFailed`` if ``audit_warehouse`` found integrity errors. Group size violations are not errors."""
    require_zero(
        "warehouse",
        miscounted_uploads=audits["load_reconciliation"]
        .where(~col("row_count_matches_expected"))
        .count(),
        share_violations=audits["share_violations"].count(),
        dominance_violations=audits["dominance_violations"].count(),
    )


def load_history(
    spark: SparkSession, data_dir: str, as_of: str = "2025-07-01 00:00:00"
) -> DataFrame:
    """List the last seven days of load attempts on the warehouse table, newest first."""
    return get_recent_loads(read_input(spark, data_dir, "load_log"), as_of).orderBy(
        "recency_rank"
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each loaded file's row count with the count declared by its sender."""
    classified = classify_input_uploads(spark, data_dir)
    return reconcile_uploads(classified.loadable(), classified.parsed)


def warehouse_group_size_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loaded customer-months that don't have exactly four category rows."""
    return find_group_size_violations(classify_input_uploads(spark, data_dir).rows())


def warehouse_share_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loaded customer-months whose shares or stated totals are inconsistent with their cells."""
    return share_violations(classify_input_uploads(spark, data_dir).rows())


def warehouse_dominance_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loaded customer-months with a missing, duplicate or incorrect dominant flag."""
    return find_dominance_violations(classify_input_uploads(spark, data_dir).rows())
