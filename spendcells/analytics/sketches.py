"""Approximate aggregations using mergeable sketches, for queries whose exact result would shuffle every key."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    struct,
    try_element_at,
    when,
)

from spendcells.operators.rows import explode_rows
from spendcells.plans.gold import with_month
from spendcells.plans.layers import (
    load_bronze,
    load_silver,
    load_silver_with_attributes,
)
from spendcells.schema import SORTED_CATEGORIES
from spendcells.sources.scratch import get_work_folder
from spendcells.sources.table import save

# 2 ** 16 HyperLogLog buckets: 64 kB at most and a standard error of 0.4 percent.
SKETCH_BITS = 16
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def customer_sketches(silver: DataFrame) -> DataFrame:
    """Return the transaction count and a HyperLogLog sketch of customer IDs per month and category."""
    sketch = hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch")
    return (
        with_month(silver)
        .groupBy("month", "merchant_category")
        .agg(count("*").alias("txns"), sketch)
    )


def roll_up_sketches(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers per month and category, with subtotals labelled 'ALL'."""
    approx_customers = hll_sketch_estimate(hll_union_agg("sketch")).alias(
        "approx_customers"
    )
    totals_df = sketches_df.cube("month", "merchant_category").agg(
        F.sum("txns").alias("txns"), approx_customers
    )
    return totals_df.fillna("ALL", ["month", "merchant_category"])


def purchase_quantiles(txns_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the count and approximate quantiles of positive amounts, grouped by ``keys``."""
    quantiles = percentile_approx("amount", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        txns_df.where(col("amount") > 0)
        .groupBy(*keys)
        .agg(
            count("*").alias("purchases"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_percent: int = 1
) -> DataFrame:
    """Return each column's non-null values that occur in at least ``min_percent`` percent of rows, with row counts.

    A fixed-size frequent-items sketch yields candidates with no false negatives. A second pass
    counts only those candidates, so neither pass shuffles the full key set.
    """
    (frequent_items,) = df.freqItems(list(columns), support=min_percent / 200).collect()
    candidate_cols = {
        name: when(
            col(name).isin([item for item in items if item is not None]), col(name)
        )
        for name, items in zip(columns, frequent_items)
    }
    counts_df = (
        df.withColumns(candidate_cols)
        .unpivot([], list(columns), "column_name", "key_value")
        .dropna()
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("approx_rows"))
    )
    return counts_df.where(
        col("approx_rows") * 100 >= df.agg(count("*")).scalar() * min_percent
    )


def audience_overlaps(silver: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of the customer sets for each pair of categories with purchases.

    A single pass builds one sketch per category; all 28 pairs are computed from those eight sketches.
    """
    sketches_df = (
        silver.where(col("amount") > 0)
        .groupBy("merchant_category")
        .agg(hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"))
        .agg(
            map_from_entries(collect_list(struct("merchant_category", "sketch"))).alias(
                "by_category"
            )
        )
    )
    category_pairs = explode_rows(
        {"category_a": lit(a), "category_b": lit(b)}
        for a, b in combinations(SORTED_CATEGORIES, 2)
    )
    sketch_a, sketch_b = (
        try_element_at("by_category", name) for name in ("category_a", "category_b")
    )
    union_size = hll_sketch_estimate(hll_union(sketch_a, sketch_b))
    intersection_size = (
        hll_sketch_estimate(sketch_a) + hll_sketch_estimate(sketch_b) - union_size
    )
    return (
        sketches_df.select("by_category", category_pairs)
        .where(sketch_a.isNotNull() & sketch_b.isNotNull())
        .select(
            "category_a",
            "category_b",
            union_size.alias("approx_either"),
            greatest(least(intersection_size, union_size), lit(0)).alias("approx_both"),
        )
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a sketch per month and category, then use the sketches to estimate active customers with all subtotals."""
    sketches_df = customer_sketches(load_silver(spark, data_dir))
    return roll_up_sketches(
        save(sketches_df, f"{get_work_folder(spark, root)}/customer_sketches")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate purchase amount quantiles per category and card type, to set offer thresholds."""
    return purchase_quantiles(
        load_silver_with_attributes(spark, data_dir, "card_type"),
        ["merchant_category", "card_type"],
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers and merchants that account for at least 1 percent of Bronze rows."""
    return find_heavy_hitters(
        load_bronze(spark, data_dir), ["customer_id", "merchant_id"]
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the combined reach and audience overlap for each pair of category campaigns."""
    return audience_overlaps(load_silver(spark, data_dir))
