"""Share of wallet per customer and category across multiple months."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, when

from spendcells.functions.numbers import money_sum, safe_divide
from spendcells.operators.ranking import argmax_label
from spendcells.plans.gold import with_warehouse_share
from spendcells.plans.layers import load_gold

Period = tuple[str, str]


def mean_monthly_shares(gold: DataFrame) -> DataFrame:
    """Return the mean monthly spend share per customer and category.

    Months are weighted equally and months without the category are excluded, so a customer's means
    may not sum to 1.
    """
    return gold.groupBy("customer_id", "merchant_category").agg(
        safe_divide(F.sum("spend_share"), count("spend_share")).alias(
            "avg_monthly_spend_share"
        ),
        count("*").alias("months_present"),
        money_sum("spend").alias("total_spend_across_months"),
        F.sum("txns").alias("total_txns_across_months"),
    )


def pooled_shares(gold: DataFrame) -> DataFrame:
    """Return the spend share per customer and category as a ratio of sums, which weights months by spend.

    ``pooled_share`` divides by total spend in the months in which the category was used;
    ``wallet_share`` divides by total spend in all months.
    """
    totals_df = gold.groupBy("customer_id", "merchant_category").agg(
        money_sum("spend").alias("category_spend"),
        money_sum("customer_month_spend").alias("present_months_spend"),
    )
    spend = col("category_spend")
    return totals_df.withColumns(
        {
            "pooled_share": safe_divide(spend, col("present_months_spend")),
            "wallet_share": safe_divide(
                spend, F.sum(spend).over(Window.partitionBy("customer_id"))
            ),
        }
    )


def wallet_share_shift(gold: DataFrame, earlier: Period, later: Period) -> DataFrame:
    """Return the total variation distance between each customer's category shares in two periods.

    Periods are inclusive (first month, last month) ranges. The distance ranges from 0 (identical
    shares) to 1 (no overlap). Negative category totals are clamped to 0, and only customers with a
    positive category total in both periods are included.
    """

    def sum_period_spend(period: Period) -> Column:
        return greatest(
            F.sum(when(col("month").between(*period), col("spend"))), lit(0)
        )

    def compute_share(col_name: str) -> Column:
        return safe_divide(
            col(col_name), F.sum(col_name).over(Window.partitionBy("customer_id"))
        )

    return (
        gold.groupBy("customer_id", "merchant_category")
        .agg(
            sum_period_spend(earlier).alias("earlier"),
            sum_period_spend(later).alias("later"),
        )
        .withColumn("moved", F.abs(compute_share("later") - compute_share("earlier")))
        .where(col("moved").isNotNull())
        .groupBy("customer_id")
        .agg(
            least(F.sum("moved") / 2, lit(1.0)).alias("shift"),
            argmax_label("merchant_category", col("earlier")).alias("earlier_top"),
            argmax_label("merchant_category", col("later")).alias("later_top"),
        )
    )


def customer_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's average monthly spend share per category."""
    return mean_monthly_shares(with_warehouse_share(load_gold(spark, data_dir)))


def pooled_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's category share as a ratio of sums."""
    return pooled_shares(load_gold(spark, data_dir))


def wallet_shift(
    spark: SparkSession,
    data_dir: str,
    earlier: Period = ("2025-01", "2025-03"),
    later: Period = ("2025-04", "2025-06"),
) -> DataFrame:
    """Measure the change in each customer's category shares between two quarters."""
    return wallet_share_shift(load_gold(spark, data_dir), earlier, later)
