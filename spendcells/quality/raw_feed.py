"""Data quality checks and profiling for the raw feed, before any cleaning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    expr,
    length,
    lit,
    struct,
    to_date,
    when,
    xxhash64,
)

from spendcells.functions.dates import month_of, parse_day
from spendcells.functions.numbers import null_to_zero
from spendcells.functions.text import normalize_label
from spendcells.operators.checks import key_totals, repeated_keys, value_counts
from spendcells.operators.joins import join_skewed
from spendcells.operators.rows import create_literal_df, explode_rows
from spendcells.plans.layers import load_bronze, load_customers, load_raw
from spendcells.plans.silver import parse_amount
from spendcells.quality.expectations import (
    DEFAULT_EXPECTATIONS,
    KNOWN_MISSPELLINGS,
    STANDARD_FEED_ROWS,
    Expectations,
)
from spendcells.schema import (
    CATEGORIES,
    CUSTOMER_COLUMNS,
    MISSING_AMOUNT,
    PLACEHOLDER_CUSTOMER_ID,
    TXN_COLUMNS,
)
from spendcells.sources.inputs import nullify_empty_strings
from spendcells.sources.scratch import materialize


def check_anomaly_thresholds(
    bronze: DataFrame,
    customers: DataFrame,
    expectations: Expectations = DEFAULT_EXPECTATIONS,
    duplicate_count: int | None = None,
) -> DataFrame:
    """Return one row per known defect type, with its observed count, allowed count and pass/fail result.

    ``duplicate_count`` is the number of rows beyond the first for each id, if it has already been computed.
    """
    computed_duplicate_count = (
        key_totals(bronze, ["txn_id"]).select("extra_rows").scalar()
    )
    is_placeholder = col("customer_id") == PLACEHOLDER_CUSTOMER_ID
    amount = col("amount")
    predicates = {
        "rows": lit(True),
        "placeholder_rows": is_placeholder,
        "na_amounts": amount == MISSING_AMOUNT,
        "negative_amounts": amount.contains("-") & (parse_amount(amount) < 0),
        "spelling_anomalies": col("merchant_category").isin(*KNOWN_MISSPELLINGS),
    }
    by_spelling = bronze.groupBy("merchant_category").agg(
        *[count_if(predicate).alias(name) for name, predicate in predicates.items()]
    )
    counts = by_spelling.agg(
        count("*").alias("raw_spellings"),
        *[null_to_zero(F.sum(name)).alias(name) for name in predicates],
    )
    counts = counts.withColumns(
        {
            "duplicate_extras": (
                computed_duplicate_count
                if duplicate_count is None
                else lit(duplicate_count).cast("bigint")
            ),
            "placeholder_in_master": customers.agg(count_if(is_placeholder)).scalar(),
        }
    )
    thresholds = {
        **{
            name: expr(f"rows * {baseline} div {STANDARD_FEED_ROWS}")
            for name, baseline in expectations.defect_levels.items()
        },
        "raw_spellings": lit(expectations.raw_spellings),
        "placeholder_in_master": lit(0),
    }
    check_rows = explode_rows(
        {
            "measure": lit(name),
            "observed": col(name),
            "allowed": threshold.cast("bigint"),
        }
        for name, threshold in thresholds.items()
    )
    return counts.select(check_rows).withColumn(
        "passed", col("observed") <= col("allowed")
    )


def summarize_duplicate_transactions(txns: DataFrame) -> DataFrame:
    """Return the extra row count, version count, differing columns and arrival range for each duplicate id."""
    compared_columns = TXN_COLUMNS[1:]
    # Most ids are unique. Prefiltering on duplicate id hashes keeps them out of both aggregations.
    hashed = txns.withColumn("id_hash", xxhash64("txn_id"))
    candidates = join_skewed(
        hashed, materialize(repeated_keys(hashed, ["id_hash"])), "id_hash", "left_semi"
    )
    versions = candidates.groupBy(*TXN_COLUMNS).agg(
        count("*").alias("copies"),
        F.min("arrived_at").alias("first"),
        F.max("arrived_at").alias("last"),
    )
    differing_columns = concat_ws(
        ",", *[when(_has_multiple_values(name), name) for name in compared_columns]
    )
    report = versions.groupBy("txn_id").agg(
        (F.sum("copies") - 1).alias("extra_rows"),
        count("*").alias("versions"),
        when(count("*") > 1, differing_columns).alias("differing_columns"),
        F.min("first").alias("first_arrival"),
        F.max("last").alias("last_arrival"),
    )
    return report.where(col("extra_rows") > 0)


def compute_arrival_lags(txns: DataFrame) -> DataFrame:
    """Count raw rows by transaction month and arrival lag in days, with the cumulative share of the month's rows."""
    lag_days = datediff(to_date("arrived_at"), parse_day(col("txn_date")))
    lags = txns.select(
        month_of(col("txn_date")).alias("month"), lag_days.alias("lag_days")
    ).dropna()
    month_window = Window.partitionBy("month")
    row_count = F.sum("row_total")
    return (
        lags.groupBy("month", "lag_days")
        .agg(count("*").alias("row_total"))
        .withColumn(
            "share_arrived",
            row_count.over(month_window.orderBy("lag_days"))
            / row_count.over(month_window),
        )
    )


def summarize_category_spellings(txns: DataFrame) -> DataFrame:
    """Return each raw category spelling with its normalized label, whether that is canonical, and its row count."""
    normalized = normalize_label(col("merchant_category"))
    return (
        txns.groupBy("merchant_category")
        .count()
        .select(
            col("merchant_category").alias("raw_category"),
            normalized.alias("normalized"),
            coalesce(normalized.isin(*CATEGORIES), lit(False)).alias("is_canonical"),
            col("count").alias("row_total"),
        )
    )


def profile_columns(
    df: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Compute the null, empty, padded and distinct counts and the maximum length of each string column in one pass."""
    # A zero count per column keeps the column in the report when the table is empty.
    zero_counts = [(name, None, 0) for name in columns]
    counts = value_counts(df, columns, "column_name", "value").unionByName(
        create_literal_df(
            df.sparkSession,
            zero_counts,
            "column_name string, value string, count bigint",
        )
    )
    value = col("value")

    def count_rows_where(condition: Column) -> Column:
        return null_to_zero(F.sum(when(condition, col("count"))))

    return counts.groupBy(lit(table_name).alias("table_name"), "column_name").agg(
        F.sum("count").alias("row_total"),
        count_rows_where(value.isNull()).alias("null_values"),
        count_rows_where(value == "").alias("empty_values"),
        count_rows_where(value.startswith(" ") | value.endswith(" ")).alias(
            "padded_values"
        ),
        count(value).alias("distinct_values"),
        F.max(length(value)).alias("max_length"),
    )


def bronze_anomaly_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each known defect type in the feed and compare it with its threshold."""
    return check_anomaly_thresholds(
        load_bronze(spark, data_dir), load_customers(spark, data_dir)
    )


def duplicate_txn_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each duplicate transaction id, distinguishing exact duplicates from conflicting versions."""
    return summarize_duplicate_transactions(
        nullify_empty_strings(load_raw(spark, data_dir, "card_txns"))
    )


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival lag of each month's transactions, to decide when a day or month can be closed."""
    return compute_arrival_lags(load_raw(spark, data_dir, "card_txns"))


def category_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every raw category spelling to its normalized label."""
    return summarize_category_spellings(load_bronze(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of both raw inputs as stored, before empty strings are converted to null."""
    customer_profile = profile_columns(
        load_raw(spark, data_dir, "card_customers"), "card_customers", CUSTOMER_COLUMNS
    )
    return customer_profile.unionByName(
        profile_columns(
            load_raw(spark, data_dir, "card_txns"), "card_txns", TXN_COLUMNS
        )
    )


def _has_multiple_values(column_name: str) -> Column:
    """Return an aggregate that is true if the column varies within the group. The struct makes null count as a value."""
    return F.min(struct(column_name)) != F.max(struct(column_name))
