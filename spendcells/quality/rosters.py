"""Validate the behavioural segments against their expected customer lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, length, lit, struct

from spendcells.analytics.switches import customer_switch_flags, indexed_top_categories
from spendcells.operators.parallel import run_in_parallel
from spendcells.operators.ranking import with_global_row_number
from spendcells.operators.rows import explode_rows
from spendcells.plans.layers import load_customers, load_gold
from spendcells.quality.expectations import DEFAULT_EXPECTATIONS, Expectations

# Segment name -> (observed membership flag, expected membership flag).
SEGMENTS = {
    "switchers_mid_period": ("mid_period", "among_first"),
    "switchers_first_last": ("first_last", "among_first"),
    "always_disagreeing_customers": ("always_disagrees", "among_last"),
}


def build_expected_segments(
    customers: DataFrame, expectations: Expectations = DEFAULT_EXPECTATIONS
) -> DataFrame:
    """Flag each customer as ``among_first`` or ``among_last`` when ordered by customer id.

    The first customers are expected to be switchers, and the last to be those whose top categories
    by spend and by transaction count always disagree.
    """
    ranked_df = with_global_row_number(
        customers.select("customer_id"),
        [length("customer_id"), col("customer_id")],
        "place",
    )
    customer_count = customers.count()
    row_number = col("place")
    return ranked_df.select(
        "customer_id",
        (row_number <= customer_count * expectations.switcher_percent // 100).alias(
            "among_first"
        ),
        (
            row_number
            > customer_count - customer_count * expectations.disagreeing_percent // 100
        ).alias("among_last"),
    )


def check_segment_membership(
    top_categories: DataFrame, expected_segments: DataFrame
) -> DataFrame:
    """Count the observed, expected, missing and unexpected customers in each segment.

    ``top_categories`` is the output of ``indexed_top_categories``.
    """
    segment_counts = [
        struct(
            count_if(observed_flag).alias("observed"),
            count_if(expected_flag).alias("expected"),
            count_if(col(expected_flag) & ~col(observed_flag)).alias("missing"),
            count_if(col(observed_flag) & ~col(expected_flag)).alias("unexpected"),
        ).alias(segment)
        for segment, (observed_flag, expected_flag) in SEGMENTS.items()
    ]
    return (
        expected_segments.join(
            customer_switch_flags(top_categories), "customer_id", "full"
        )
        .fillna(False)
        .agg(*segment_counts)
        .select(
            explode_rows(
                {"segment": lit(segment), "counts": col(segment)}
                for segment in SEGMENTS
            )
        )
        .select("segment", "counts.*")
        .withColumn("passed", col("missing") + col("unexpected") == 0)
    )


def segment_roster_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the size and membership of each behavioural segment against its expected customer list."""
    top_categories, expected_segments = run_in_parallel(
        spark,
        lambda: indexed_top_categories(load_gold(spark, data_dir)),
        lambda: build_expected_segments(load_customers(spark, data_dir)),
    )
    return check_segment_membership(top_categories, expected_segments)
