"""Dashboard aggregates over all cardholders."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    first,
    grouping,
    row_number,
    when,
)

from spendcells.analytics.dominance import dominant_category_rows
from spendcells.analytics.segments import segment_records
from spendcells.functions.dates import month_index
from spendcells.functions.numbers import to_money, money_sum, safe_divide
from spendcells.operators.ranking import top_n_per_group
from spendcells.plans.gold import with_month
from spendcells.plans.layers import load_customers, load_gold, load_silver
from spendcells.schema import CUSTOMER_ATTRIBUTES
from spendcells.sources.scratch import materialize


def attribute_cube(gold: DataFrame) -> DataFrame:
    """Build a cube of customers, transactions and spend over the three customer attributes and category.

    Each customer has one set of attributes, so exact distinct counts are additive across attribute
    values. They are not additive across categories, so category rollups count only each customer's
    first category. This lets the cube expand a small pre-aggregate instead of the Gold rows.
    """
    dimensions = (*CUSTOMER_ATTRIBUTES, "merchant_category")
    sum_exprs = [F.sum("txns").alias("txns"), money_sum("spend").alias("spend")]
    is_first = (
        row_number().over(
            Window.partitionBy("customer_id").orderBy("merchant_category")
        )
        == 1
    )
    summary_df = (
        gold.groupBy("customer_id", *dimensions)
        .agg(*sum_exprs)
        .withColumn("is_first", is_first)
        .groupBy(*dimensions)
        .agg(
            count("*").alias("in_category"),
            count_if("is_first").alias("in_any"),
            *sum_exprs
        )
    )
    customer_count = when(
        grouping("merchant_category") == 1, F.sum("in_any")
    ).otherwise(F.sum("in_category"))
    grouping_id = F.grouping_id().cast("int")
    cube_df = summary_df.cube(*dimensions).agg(
        grouping_id.alias("rolled_up"), customer_count.alias("customers"), *sum_exprs
    )
    return cube_df.select("rolled_up", *dimensions, "customers", "txns", "spend")


def category_trend(gold: DataFrame) -> DataFrame:
    """Return monthly customers and spend per category, with spend share, month-over-month change and running total."""
    totals_df = gold.groupBy("month", "merchant_category").agg(
        count("*").alias("customers"),
        count_if(col("is_dominant") == 1).alias("dominant_customers"),
        F.sum("txns").alias("txns"),
        money_sum("spend").alias("spend"),
    )
    category_window = Window.partitionBy("merchant_category").orderBy(
        month_index(col("month"))
    )
    spend = col("spend")
    return totals_df.withColumns(
        {
            "month_share": safe_divide(
                spend, F.sum(spend).over(Window.partitionBy("month"))
            ),
            "spend_change": to_money(
                spend - F.sum(spend).over(category_window.rangeBetween(-1, -1))
            ),
            "cumulative_spend": to_money(F.sum(spend).over(category_window)),
        }
    )


def segment_mix(gold: DataFrame) -> DataFrame:
    """Return each dominant category's customer share per attribute value and month, and its lift over all customers."""
    segment_keys = ("month", "dominant_category")
    counts_df = materialize(
        dominant_category_rows(gold)
        .unpivot(
            list(segment_keys),
            list(CUSTOMER_ATTRIBUTES),
            "attribute",
            "attribute_value",
        )
        .groupBy("attribute", "attribute_value", *segment_keys)
        .agg(count("*").alias("customers"))
    )

    def compute_share(*partition_cols: str) -> Column:
        return col("customers") / F.sum("customers").over(
            Window.partitionBy("attribute", "month", *partition_cols)
        )

    overall_df = counts_df.groupBy("attribute", *segment_keys).agg(
        F.sum("customers").alias("customers")
    )
    overall_df = overall_df.select(
        "attribute", *segment_keys, compute_share().alias("overall_share")
    )
    return (
        counts_df.withColumn("share", compute_share("attribute_value"))
        .join(overall_df, ["attribute", *segment_keys])
        .select(
            *counts_df.columns,
            "share",
            (col("share") / col("overall_share")).alias("lift")
        )
    )


def leading_merchants(silver: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` merchants by net spend for each month and category."""
    group_keys = ("month", "merchant_category")
    totals_df = (
        with_month(silver.dropna(subset="merchant_id"))
        .groupBy(*group_keys, "merchant_id")
        .agg(
            money_sum("amount").alias("spend"),
            count("*").alias("txns"),
            count_distinct("customer_id").alias("customers"),
        )
    )
    ranked_df = top_n_per_group(
        totals_df,
        group_keys,
        [desc("spend"), asc("merchant_id")],
        top_n,
        "merchant_rank",
    )
    return ranked_df.select(
        *group_keys, "merchant_rank", "merchant_id", "spend", "txns", "customers"
    )


def cohort_activity(gold: DataFrame) -> DataFrame:
    """Return monthly activity and category retention per cohort (first active month and its dominant category)."""
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    cohort_cols = {
        "first_month": first("month").over(customer_window),
        "first_category": first("dominant_category").over(customer_window),
    }
    counts_df = (
        dominant_category_rows(gold)
        .withColumns(cohort_cols)
        .groupBy(*cohort_cols, "month")
        .agg(
            count("*").alias("active_customers"),
            count_if(col("dominant_category") == col("first_category")).alias(
                "same_category_customers"
            ),
            money_sum("customer_month_spend").alias("net_spend"),
        )
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy(*cohort_cols))
    return counts_df.withColumn("active_share", col("active_customers") / cohort_size)


def segment_totals(segments_df: DataFrame) -> DataFrame:
    """Aggregate ``segment_records`` output into customers, transactions and spend per behaviour and spend segment."""
    return segments_df.groupBy("behaviour", "spend_segment").agg(
        count("*").alias("customers"),
        count_if(col("visit_segment") != col("spend_segment")).alias(
            "visiting_elsewhere"
        ),
        F.sum("txns").alias("txns"),
        money_sum("net_spend").alias("net_spend"),
        safe_divide(F.sum("net_spend"), F.sum("active_months")).alias(
            "spend_per_active_month"
        ),
    )


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend, transactions and customers for every combination of city, card type, age band and category."""
    return attribute_cube(load_gold(spark, data_dir))


def monthly_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each category's spend, customers and dominance month by month."""
    return category_trend(load_gold(spark, data_dir))


def segment_mix_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which dominant categories are over- or under-represented in each city, card type and age band."""
    return segment_mix(load_gold(spark, data_dir))


def activity_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how many customers in each cohort are active, and have their initial dominant category, each month."""
    return cohort_activity(load_gold(spark, data_dir))


def segment_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer counts and spend by behaviour and spend segment, including inactive customers."""
    return segment_totals(
        segment_records(load_gold(spark, data_dir), load_customers(spark, data_dir))
    )


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten merchants by net spend in each category and month."""
    return leading_merchants(load_silver(spark, data_dir))
