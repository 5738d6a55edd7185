"""Refund impact on Gold aggregates. Gold records a refund in the month it occurs, regardless of purchase date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, trunc, when

from spendcells.functions.numbers import to_money, money_sum, null_to_zero
from spendcells.operators.ranking import argmax_label
from spendcells.plans.gold import with_month
from spendcells.plans.layers import load_customer_summary, load_silver
from spendcells.schema import CELL_KEY, CUSTOMER_MONTH_KEY


def refund_effects(silver: DataFrame) -> DataFrame:
    """Return gross and net spend per customer-month with refunds, and whether they change the dominant category."""
    amount = col("amount")
    category_totals_df = (
        with_month(silver)
        .groupBy(*CELL_KEY)
        .agg(
            count_if(amount < 0).alias("refunds"),
            F.sum(amount).alias("net"),
            F.sum(when(amount > 0, amount)).alias("gross"),
        )
    )
    gross_spend = null_to_zero(F.sum("gross"))
    monthly_df = category_totals_df.groupBy(*CUSTOMER_MONTH_KEY).agg(
        F.sum("refunds").alias("refunds"),
        to_money(F.sum("net") - gross_spend).alias("refund_amount"),
        to_money(gross_spend).alias("gross_spend"),
        money_sum("net").alias("net_spend"),
        argmax_label("merchant_category", col("net")).alias("dominant_net"),
        argmax_label("merchant_category", col("gross")).alias("dominant_gross"),
    )
    dominant_changed = coalesce(
        col("dominant_gross") != col("dominant_net"), lit(False)
    )
    return monthly_df.where(col("refunds") > 0).withColumn("flipped", dominant_changed)


def match_refunds_to_purchases(silver: DataFrame) -> DataFrame:
    """Match daily refunds per customer and merchant to the latest purchase date on or before the refund, if any.

    Every refund is counted; refunds with a null merchant are unmatched. Purchases are semi-joined to
    the customer-merchant pairs with refunds and aggregated by day, so the window scans few rows.
    """
    amount = col("amount")
    join_keys = ["customer_id", "merchant_id"]
    txns_df = silver.select(*join_keys, "txn_date", "amount")
    refunds_df = txns_df.where(amount < 0)
    purchases_df = txns_df.where(amount > 0).join(
        refunds_df.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    daily_df = (
        refunds_df.unionByName(purchases_df)
        .groupBy(*join_keys, "txn_date")
        .agg(
            count_if(amount < 0).alias("refunds"),
            money_sum(when(amount < 0, amount)).alias("refund_amount"),
            bool_or(amount > 0).alias("bought"),
        )
    )
    txn_date = col("txn_date").cast("date")
    last_purchase_date = F.max(when(col("bought"), txn_date)).over(
        Window.partitionBy(*join_keys).orderBy("txn_date")
    )
    return (
        daily_df.select(
            *join_keys,
            txn_date.alias("refund_date"),
            "refunds",
            "refund_amount",
            last_purchase_date.alias("purchase_date")
        )
        .where(col("refunds") > 0)
        .withColumn(
            "crosses_months", col("purchase_date") < trunc("refund_date", "month")
        )
    )


def refund_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how much refunds reduce each customer-month's spend and whether they change its dominant category."""
    return load_customer_summary(spark, data_dir, refund_effects)


def refund_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to a purchase date, to explain negative spend in Gold and identify unmatched refunds."""
    return match_refunds_to_purchases(load_silver(spark, data_dir))
