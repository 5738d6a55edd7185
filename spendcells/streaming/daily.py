"""Daily metrics from the transaction stream: spend per category and the feed's defect rate.

Lateness is determined from each row's transaction and arrival dates rather than a watermark. A
watermark depends on batch boundaries and silently drops late rows; these metrics are independent
of batching.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, to_date, when
from pyspark.sql.streaming import StreamingQuery

from spendcells.functions.numbers import null_to_zero
from spendcells.operators.parallel import run_in_parallel
from spendcells.plans.lake import Lake
from spendcells.plans.silver import apply_validation_rules
from spendcells.schema import MONEY_TYPE, REJECT_REASONS
from spendcells.sources.keyed_table import KeyedTable
from spendcells.sources.scratch import scratch
from spendcells.sources.table import COMPRESSION, Table
from spendcells.streaming.transactions import (
    ARRIVAL_SCHEMA,
    add_totals,
    arrival_ledger,
    record_first_arrivals,
    replay_transactions,
    start_batches,
)

# A day's spend is finalized this many days after the transaction date.
ALLOWED_LATENESS_DAYS = 7
# Alert when more than this percentage of a day's rows fail validation.
ALERT_THRESHOLD_PERCENT = 5


def get_daily_spend_table(lake: Lake) -> KeyedTable:
    """Return the table of spend and on-time and late transaction counts per day and category."""
    schema = f"txn_date date, merchant_category string, txns bigint, spend {MONEY_TYPE}, late_txns bigint"
    return lake.keyed_table(
        "daily_category_spend", schema, key=["txn_date", "merchant_category"]
    )


def get_late_rows_table(lake: Lake) -> Table:
    """Return the table of transactions that arrived after the allowed lateness."""
    return lake.table("late_transactions", ARRIVAL_SCHEMA)


def aggregate_daily_totals(arrivals: DataFrame) -> DataFrame:
    """Aggregate the on-time count, on-time spend and late count per day and category."""
    return arrivals.groupBy(
        col("txn_date").cast("date").alias("txn_date"), "merchant_category"
    ).agg(
        count_if(~_is_late()).alias("txns"),
        null_to_zero(F.sum(when(~_is_late(), col("amount")))).alias("spend"),
        count_if(_is_late()).alias("late_txns"),
    )


def start_daily_spend(
    lake: Lake, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Maintain spend per day and category. Late rows are counted and stored separately, but excluded from spend."""
    ledger = arrival_ledger(lake, "daily_spend_ledger")
    spend_table = get_daily_spend_table(lake)

    def process_batch(batch: DataFrame, label: str) -> None:
        with scratch(lake.spark, COMPRESSION) as store:
            txns = record_first_arrivals(lake, ledger, batch, label, store)
            run_in_parallel(
                lake.spark,
                lambda: get_late_rows_table(lake).append(txns.where(_is_late()), label),
                lambda: add_totals(spend_table, aggregate_daily_totals(txns), label),
            )

    return start_batches(
        lake, inbox, "daily_spend", process_batch, every, whole_deliveries=True
    )


def start_feed_quality(
    lake: Lake, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Maintain raw row counts and reject counts per arrival day. Rejects count toward their first failed rule."""
    quality_table = _get_quality_table(lake)

    def process_batch(batch: DataFrame, label: str) -> None:
        validated = apply_validation_rules(batch, lake.silver_customers.read())
        counts = validated.groupBy(to_date("arrived_at").alias("arrival_day")).agg(
            count("*").alias("rows_in"),
            *[count_if(col("reason") == name).alias(name) for name in REJECT_REASONS],
        )
        add_totals(quality_table, counts, label)

    return start_batches(lake, inbox, "feed_quality", process_batch, every)


def read_feed_quality(lake: Lake) -> DataFrame:
    """Read the daily counts, with an ``alert`` flag for days whose defect rate exceeds the threshold."""
    defects = sum(map(col, REJECT_REASONS))
    return (
        _get_quality_table(lake)
        .read()
        .withColumn("alert", defects * 100 > col("rows_in") * ALERT_THRESHOLD_PERCENT)
    )


def stream_daily_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transactions into daily spend per category, finalizing each day after a week."""
    return get_daily_spend_table(
        replay_transactions(spark, data_dir, start_daily_spend)
    ).read()


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transactions through the four validation rules and return defects and alerts per arrival day."""
    return read_feed_quality(replay_transactions(spark, data_dir, start_feed_quality))


def _get_quality_table(lake: Lake) -> KeyedTable:
    count_fields = ", ".join(f"{name} bigint" for name in ("rows_in", *REJECT_REASONS))
    return lake.keyed_table(
        "feed_quality", f"arrival_day date, {count_fields}", key=["arrival_day"]
    )


def _is_late() -> Column:
    return (
        datediff(to_date("arrived_at"), col("txn_date").cast("date"))
        > ALLOWED_LATENESS_DAYS
    )
