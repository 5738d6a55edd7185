"""Dominant category per customer-month: by spend, by transaction count, or over a rolling window."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from spendcells.functions.dates import month_index, month_from_index
from spendcells.functions.numbers import to_money, money_sum, safe_divide
from spendcells.operators.ranking import argmax_label, top_n_per_group
from spendcells.plans.gold import with_warehouse_share
from spendcells.plans.layers import load_gold
from spendcells.schema import CUSTOMER_MONTH_KEY, REPORT_MONTHS


def dominant_category_rows(gold: DataFrame) -> DataFrame:
    """Return the row with the highest signed spend per customer-month, with its category as ``dominant_category``."""
    return gold.where(col("is_dominant") == 1).withColumnRenamed(
        "merchant_category", "dominant_category"
    )


def top_category_by_spend(gold: DataFrame) -> DataFrame:
    """Return each customer-month's dominant category, with its spend and spend share."""
    share = col("spend_share").cast("double")
    return dominant_category_rows(gold).select(
        *CUSTOMER_MONTH_KEY, "dominant_category", "spend", share.alias("spend_share")
    )


def top_category_by_txn_count(gold: DataFrame) -> DataFrame:
    """Return each customer-month's top category by transaction count, with its share of transactions."""
    share = col("txns") / F.sum("txns").over(Window.partitionBy(*CUSTOMER_MONTH_KEY))
    order_by = [desc("txns"), asc("merchant_category")]
    return top_n_per_group(
        gold.withColumn("visit_share", share), CUSTOMER_MONTH_KEY, order_by, 1, "rank"
    ).select(
        *CUSTOMER_MONTH_KEY,
        col("merchant_category").alias("dominant_category"),
        "txns",
        "visit_share",
    )


def monthly_top_categories(gold: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each customer-month's top category by spend and by count, a mismatch flag, and any ``extra_aggs``."""
    return (
        gold.groupBy(*CUSTOMER_MONTH_KEY)
        .agg(
            argmax_label("merchant_category", col("spend")).alias("dom_by_spend"),
            argmax_label("merchant_category", col("txns")).alias("dom_by_count"),
            *extra_aggs,
        )
        .withColumn("disagrees", col("dom_by_spend") != col("dom_by_count"))
    )


def customers_with_top_category_mismatch(
    gold: DataFrame, months: int | None = REPORT_MONTHS
) -> DataFrame:
    """Return customers whose top categories by spend and by count differ in exactly ``months`` months.

    If ``months`` is None, they must differ in all of the customer's active months.
    """
    counts_df = (
        monthly_top_categories(gold)
        .groupBy("customer_id")
        .agg(
            count("*").alias("months_checked"),
            count_if("disagrees").alias("months_disagreeing"),
        )
    )
    return counts_df.where(
        col("months_disagreeing")
        == (col("months_checked") if months is None else months)
    )


def rolling_dominant_categories(gold: DataFrame, months: int = 3) -> DataFrame:
    """Return the dominant category over the ``months`` calendar months ending in each active customer-month.

    Each row is exploded into every window that covers its month, so a category is ranked even if
    it has no transactions in the window's last month. Windows that end in an inactive month, which
    has no dominant row, are dropped.
    """
    rolling_df = (
        gold.withColumn("age", explode(sequence(lit(0), lit(months - 1))))
        .groupBy(
            "customer_id",
            (month_index(col("month")) + col("age")).alias("period"),
            "merchant_category",
        )
        .agg(
            F.sum("spend").alias("spend"),
            bool_or((col("age") == 0) & (col("is_dominant") == 1)).alias(
                "leads_own_month"
            ),
        )
    )
    rolling_category = argmax_label("merchant_category", col("spend"))
    monthly_category = F.max(when(col("leads_own_month"), col("merchant_category")))
    return (
        rolling_df.groupBy("customer_id", "period")
        .agg(
            month_from_index(col("period")).alias("month"),
            rolling_category.alias("rolling_category"),
            to_money(F.max("spend")).alias("rolling_spend"),
            money_sum("spend").alias("period_spend"),
            (rolling_category != monthly_category).alias("differs"),
        )
        .where(col("differs").isNotNull())
        .drop("period")
    )


def dominance_margins(gold: DataFrame) -> DataFrame:
    """Return each customer-month's margin over the runner-up category and the Herfindahl index of positive spend."""
    customer_month_window = Window.partitionBy(*CUSTOMER_MONTH_KEY)
    rank_window = customer_month_window.orderBy(desc("spend"), "merchant_category")
    positive_spend = when(col("spend") > 0, col("spend"))
    positive_total = F.sum(positive_spend).over(customer_month_window)
    margin_cols = {
        "runner_up": lead("merchant_category").over(rank_window),
        "lead_spend": to_money(col("spend") - lead("spend").over(rank_window)),
        "concentration": safe_divide(
            F.sum(positive_spend * positive_spend).over(customer_month_window),
            positive_total * positive_total,
        ),
    }
    return dominant_category_rows(gold.withColumns(margin_cols)).select(
        *CUSTOMER_MONTH_KEY, "dominant_category", *margin_cols
    )


def dominant_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every customer-month to the category with the highest spend."""
    return top_category_by_spend(with_warehouse_share(load_gold(spark, data_dir)))


def dominant_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every customer-month to the category with the most transactions."""
    return top_category_by_txn_count(load_gold(spark, data_dir))


def spend_count_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top categories by spend and by transaction count for every customer-month."""
    return monthly_top_categories(load_gold(spark, data_dir))


def always_disagreeing_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose top categories by spend and by transaction count differ in all six months."""
    return customers_with_top_category_mismatch(load_gold(spark, data_dir))


def rolling_dominant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer-month a more stable segment using a trailing three-month window."""
    return rolling_dominant_categories(load_gold(spark, data_dir))


def wallet_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure spend concentration and the dominant category's margin for each customer-month."""
    return dominance_margins(load_gold(spark, data_dir))
