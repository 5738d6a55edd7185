"""Gold layer: one row (cell) per customer, month and category, with net spend, share of wallet and a dominance flag."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from spendcells.functions.dates import month_of
from spendcells.functions.numbers import money_sum, null_to_zero, rounded_ratio
from spendcells.operators.checks import measure, require_zero
from spendcells.operators.hot_keys import find_hot_keys, is_hot_key
from spendcells.operators.shares import (
    share_sum_exceeds_tolerance,
    with_share_and_dominance,
)
from spendcells.operators.task_sizes import spread, estimate_num_partitions
from spendcells.plans.cell_codes import CODED_KEY, coded, named
from spendcells.plans.lake import Lake
from spendcells.plans.silver import (
    create_lake_with_silver,
    read_silver,
    get_well_formed_transactions,
)
from spendcells.schema import (
    CELL_KEY,
    CUSTOMER_COLUMNS,
    CUSTOMER_MONTH_KEY,
    GOLD_COLUMNS,
    EXPECTED_CATEGORIES_PER_MONTH,
)

log = logging.getLogger(__name__)

# Target number of input transactions per shuffle partition.
TXNS_PER_TASK = 500_000


def with_month(silver: DataFrame) -> DataFrame:
    """Add the ``month`` of each transaction as YYYY-MM."""
    return silver.withColumn("month", month_of(col("txn_date")))


def aggregate_cells(silver: DataFrame) -> DataFrame:
    """Compute the transaction count and net spend per customer, month and category."""
    return (
        with_month(silver)
        .groupBy(*CELL_KEY)
        .agg(count("*").alias("txns"), money_sum("amount").alias("spend"))
    )


def aggregate_entries_to_gold(
    entries_df: DataFrame,
    customers: DataFrame,
    opening_cells_df: DataFrame | None = None,
) -> DataFrame:
    """Build Gold rows by summing ``txns`` and ``spend`` per cell over stored entries and any opening cells.

    In a large table each task sees few entries per cell, so map-side aggregation saves little. Entries
    are shuffled directly by customer instead, and only hot keys are pre-aggregated to limit skew.
    """

    def sum_by_cell(df: DataFrame) -> DataFrame:
        return df.groupBy(*CODED_KEY).agg(
            F.sum("txns").alias("txns"), money_sum("spend").alias("spend")
        )

    num_partitions = estimate_num_partitions(entries_df, TXNS_PER_TASK)
    entries_df = coded(entries_df)
    if num_partitions:
        is_hot = is_hot_key(
            "customer_id", find_hot_keys(entries_df, "customer_id", num_partitions)
        )
        entries_df = sum_by_cell(entries_df.where(is_hot)).unionByName(
            entries_df.where(~is_hot)
        )
    if opening_cells_df is not None:
        entries_df = entries_df.unionByName(
            coded(opening_cells_df).select(*entries_df.columns)
        )
    cells_df = sum_by_cell(
        spread(entries_df, num_partitions, "customer_id")
        if num_partitions
        else entries_df
    )
    return finalize_gold_cells(
        named(cells_df.where(col("txns") > 0)), customers, num_partitions
    )


def finalize_gold_cells(
    cells_df: DataFrame, customers: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Add shares, dominance and customer attributes to aggregated cells, dropping customers not in ``customers``.

    After aggregation a customer has at most eight cells per month, regardless of transaction volume.
    The cells are therefore repartitioned by customer, so the window, the join and any downstream
    per-customer operation all reuse a single shuffle.
    """
    shares_df = with_share_and_dominance(
        spread(cells_df, num_partitions, "customer_id"),
        group=CUSTOMER_MONTH_KEY,
        label="merchant_category",
        value="spend",
        total="customer_month_spend",
        share="spend_share",
        flag="is_dominant",
    )
    return shares_df.join(customers.select(*CUSTOMER_COLUMNS), "customer_id").select(
        *GOLD_COLUMNS
    )


def with_warehouse_share(gold: DataFrame) -> DataFrame:
    """Recompute ``spend_share`` to match the warehouse: the exact quotient, rounded to six decimals."""
    return gold.withColumn(
        "spend_share", rounded_ratio(col("spend"), col("customer_month_spend"))
    )


def gold_totals(
    gold: DataFrame, expected_categories: int = EXPECTED_CATEGORIES_PER_MONTH
) -> dict[str, int]:
    """Count Gold's rows and transactions, and the customer-months that violate each structural rule."""
    customer_months_df = gold.groupBy(*CUSTOMER_MONTH_KEY).agg(
        count("*").alias("cells"),
        F.sum("txns").alias("txns"),
        count_if(col("is_dominant") == 1).alias("dominant"),
        share_sum_exceeds_tolerance("spend_share").alias("shares_off"),
    )
    return measure(
        customer_months_df,
        gold_rows=null_to_zero(F.sum("cells")),
        gold_txns=null_to_zero(F.sum("txns")),
        months_of_unusual_size=count_if(col("cells") != expected_categories),
        months_with_shares_off=count_if("shares_off"),
        months_without_one_dominant=count_if(col("dominant") != 1),
    )


def get_silver_version_label(lake: Lake) -> str:
    """Return the label that records which Silver version a Gold write was built from."""
    return f"silver-{lake.survivors.version().number}"


def get_stored_gold_totals(
    lake: Lake,
    stored: DataFrame,
    expected_categories: int = EXPECTED_CATEGORIES_PER_MONTH,
) -> dict[str, int]:
    """Return the ``gold_totals`` of the stored table. Each build caches them under checkpoints/measurements."""
    return lake.measure_once(
        f"gold-{expected_categories}",
        stored,
        lambda gold: gold_totals(gold, expected_categories),
    )


def build_gold(lake: Lake) -> DataFrame:
    """Rebuild Gold from the stored Silver tables, publishing it only if the share and dominance checks pass."""

    def audit_gold(stored: DataFrame) -> None:
        totals = get_stored_gold_totals(lake, stored)
        log.info(
            "%d customer-months lack exactly %d cells",
            totals["months_of_unusual_size"],
            EXPECTED_CATEGORIES_PER_MONTH,
        )
        require_zero(
            "Gold",
            shares_sum=totals["months_with_shares_off"],
            one_dominant=totals["months_without_one_dominant"],
        )

    entries_df = with_month(read_silver(lake)).select(
        *CELL_KEY, lit(1).alias("txns"), col("amount").alias("spend")
    )
    cells_df = aggregate_entries_to_gold(entries_df, lake.silver_customers.read())
    return lake.gold.replace(cells_df, get_silver_version_label(lake), audit_gold)


def derive_gold(bronze: DataFrame, customers: DataFrame) -> DataFrame:
    """Derive Gold directly from Bronze rows without writing any tables.

    Unknown customers are dropped by the join with the customer master, after aggregation. This gives
    the same cells as rejecting their transactions individually, but avoids a transaction-level join.
    """
    return finalize_gold_cells(
        aggregate_cells(get_well_formed_transactions(bronze)),
        customers,
        estimate_num_partitions(bronze, TXNS_PER_TASK),
    )


def gold_cells(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write Silver, build and validate Gold from it, and return the stored Gold table."""
    return build_gold(create_lake_with_silver(spark, data_dir, root))
