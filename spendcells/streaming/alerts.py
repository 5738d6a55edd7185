"""Alerts for changes in a customer's top category by cumulative spend.

Per-key streaming state would route every transaction of a hot key, such as a fleet account, through
one task. Instead, hot keys are pre-aggregated per arrival time, and running totals are persisted in
a table between batches.
"""

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lag, lit, when
from pyspark.sql.streaming import StreamingQuery

from spendcells.functions.dates import epoch_seconds
from spendcells.operators.hot_keys import find_hot_keys, is_hot_key
from spendcells.operators.task_sizes import spread, estimate_num_partitions
from spendcells.plans.lake import Lake
from spendcells.schema import SORTED_CATEGORIES, MONEY_TYPE
from spendcells.sources.scratch import scratch
from spendcells.sources.table import COMPRESSION, Table
from spendcells.streaming.transactions import (
    add_totals,
    arrival_ledger,
    record_first_arrivals,
    replay_transactions,
    start_batches,
)

# Target number of transactions per task when computing running totals.
ARRIVALS_PER_TASK = 200_000


def get_alerts_table(lake: Lake) -> Table:
    """Return the alerts table, with one row per change in a customer's top category."""
    change_fields = (
        f"from_category string, to_category string, leader_spend {MONEY_TYPE}"
    )
    return lake.table(
        "switch_alerts",
        f"customer_id string, arrived_at timestamp_ntz, {change_fields}",
    )


def pivot_category_spend(txns: DataFrame, *keys: str) -> DataFrame:
    """Pivot net spend per key into one column per category. Categories without transactions are null."""
    category = col("merchant_category")
    amount = col("amount")
    return txns.groupBy(*keys).agg(
        *[F.sum(when(category == c, amount)).alias(c) for c in SORTED_CATEGORIES]
    )


def detect_leader_changes(txns: DataFrame, opening_balances: DataFrame) -> DataFrame:
    """Return the arrivals that change a customer's top category, starting from ``opening_balances``."""
    arrival_window = Window.partitionBy("customer_id", "stretch").orderBy("arrived_at")
    running_window = arrival_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    leader = coalesce(
        *[when(col(name) == col("leader_spend"), name) for name in SORTED_CATEGORIES]
    )
    return (
        _split_into_chunks(txns, opening_balances)
        .withColumns(
            {name: F.sum(name).over(running_window) for name in SORTED_CATEGORIES}
        )
        .withColumn("leader_spend", greatest(*SORTED_CATEGORIES))
        .withColumn("to_category", leader)
        .withColumn("from_category", lag("to_category").over(arrival_window))
        .where(col("from_category") != col("to_category"))
        .select(
            "customer_id", "arrived_at", "from_category", "to_category", "leader_spend"
        )
    )


def start_switch_alerts(
    lake: Lake, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends each top-category change to the alerts table exactly once."""
    category_fields = ", ".join(f"{name} {MONEY_TYPE}" for name in SORTED_CATEGORIES)
    balances = lake.ranged_table(
        "category_balances", f"customer_id string, {category_fields}", "customer_id"
    )
    ledger = arrival_ledger(lake, "switch_alert_ledger")

    def process_batch(batch: DataFrame, label: str) -> None:
        with scratch(lake.spark, COMPRESSION) as store:
            txns = record_first_arrivals(lake, ledger, batch, label, store)
            # Write alerts before updating balances: a retried batch needs the old balances to recompute them.
            get_alerts_table(lake).append(
                detect_leader_changes(txns, balances.lookup(txns).drop("id_range")),
                label,
            )
            add_totals(balances, pivot_category_spend(txns, "customer_id"), label)

    return start_batches(
        lake, inbox, "switch_alerts", process_batch, every, whole_deliveries=True
    )


def stream_switch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transactions and return an alert for every change in a customer's top category."""
    return get_alerts_table(
        replay_transactions(spark, data_dir, start_switch_alerts)
    ).read()


def _split_into_chunks(txns: DataFrame, opening_balances: DataFrame) -> DataFrame:
    """Aggregate category spend per arrival and assign it to chunks, identified by the ``stretch`` column.

    Each chunk starts with a row that has a null ``arrived_at`` and holds the totals preceding the chunk.
    Most customers have a single chunk. Hot keys are split at arrival-time quantiles to spread them
    across tasks. Rows are shuffled once and pivoted by category only after the shuffle.
    """
    keys = ["customer_id", "stretch", "arrived_at"]
    num_partitions = estimate_num_partitions(txns, ARRIVALS_PER_TASK)
    hot_keys = find_hot_keys(txns, "customer_id", num_partitions)
    is_hot = is_hot_key("customer_id", hot_keys)
    totals = opening_balances.withColumns(
        {"stretch": lit(None).cast("double"), "arrived_at": lit(None)}
    )
    if hot_keys:
        hot_spend = pivot_category_spend(
            txns.where(is_hot), "customer_id", "arrived_at"
        )
        with_epoch = hot_spend.withColumn("time", epoch_seconds(col("arrived_at")))
        discretizer = QuantileDiscretizer(
            numBuckets=max(hot_keys.values()), inputCol="time", outputCol="stretch"
        )
        totals = (
            discretizer.fit(with_epoch)
            .transform(with_epoch)
            .drop("time")
            .unionByName(totals)
        )
        totals = totals.unionByName(
            _sum_preceding_chunks(totals.where(is_hot)), allowMissingColumns=True
        )
    unpivoted = totals.unpivot(
        keys, list(SORTED_CATEGORIES), "merchant_category", "amount"
    ).dropna(subset="amount")
    non_hot_txns = txns.where(~is_hot).select(
        "customer_id", "arrived_at", "merchant_category", "amount"
    )
    combined = non_hot_txns.unionByName(unpivoted, allowMissingColumns=True)
    return pivot_category_spend(
        spread(combined, num_partitions, "customer_id", "stretch"), *keys
    )


def _sum_preceding_chunks(chunked_spend: DataFrame) -> DataFrame:
    """Return the category totals of all preceding chunks for each customer and chunk."""
    preceding = (
        Window.partitionBy("customer_id")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = [
        F.sum(F.sum(name)).over(preceding).alias(name) for name in SORTED_CATEGORIES
    ]
    return chunked_spend.groupBy("customer_id", "stretch").agg(*prefix_sums)
