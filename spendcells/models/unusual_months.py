"""Anomaly detection for months that deviate from a customer's baseline spending."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    get,
    greatest,
    lag,
    lead,
    lit,
    percentile,
    percentile_approx,
    size,
    sort_array,
    when,
)

from spendcells.functions.numbers import money_sum, null_to_zero, safe_divide
from spendcells.operators.checks import measure
from spendcells.operators.ranking import argmax_struct, argmax_label
from spendcells.plans.layers import load_gold
from spendcells.schema import CUSTOMER_MONTH_KEY
from spendcells.sources.scratch import materialize

# A month is scored only if the customer has at least this many other active months.
MIN_OTHER_MONTHS = 2
# A customer's typical deviation is shrunk toward the global median, with a prior worth this many months.
PRIOR_MONTHS = 3
# Lower bound on the typical deviation, so that small purchases don't flag very regular customers.
MIN_TYPICAL_DEVIATION = 0.05
# A month is unusual if its deviation is at least this multiple of the customer's typical deviation.
ANOMALY_THRESHOLD = 3.0


def monthly_deviations(gold: DataFrame) -> DataFrame:
    """Compute each customer-month's deviation from baseline (``departure``) and the category furthest above baseline.

    The baseline is each category's median spend over the customer's active months, counting months without
    spend in it as 0, so it is robust to a single large purchase. The deviation is the absolute difference
    from the baseline, summed over the categories and divided by the customer's median monthly total.
    """
    customer_window = Window.partitionBy("customer_id")
    category_window = Window.partitionBy("customer_id", "merchant_category")
    clipped_spend = greatest(col("spend").cast("double"), lit(0.0))
    num_months = col("months")
    cells = (
        gold.withColumns(
            {
                "months": F.sum("is_dominant").over(customer_window),
                "largest_first": sort_array(
                    collect_list(clipped_spend).over(category_window), asc=False
                ),
            }
        )
        .withColumn(
            "normal",
            (
                _nth_largest(floor((num_months - 1) / 2))
                + _nth_largest(floor(num_months / 2))
            )
            / 2,
        )
        .withColumn(
            "whole_normal",
            F.sum(col("normal") / size("largest_first")).over(customer_window),
        )
    )
    missing_category_baseline = F.max("whole_normal") - F.sum("normal")
    monthly = cells.groupBy(*CUSTOMER_MONTH_KEY, "months").agg(
        argmax_label("merchant_category", col("spend")).alias("dominant_category"),
        argmax_label("merchant_category", clipped_spend - col("normal")).alias(
            "standout_category"
        ),
        argmax_struct("merchant_category", col("normal")).alias("most_normal"),
        money_sum("spend").alias("spend"),
        F.sum(clipped_spend).alias("total"),
        (
            F.sum(F.abs(clipped_spend - col("normal")))
            + greatest(missing_category_baseline, lit(0.0))
        ).alias("moved"),
    )
    monthly = monthly.withColumns(
        {
            "usual_spend": percentile("total", 0.5).over(customer_window),
            "usual_category": F.min("most_normal").over(customer_window)["label"],
        }
    )
    deviation = when(
        num_months > MIN_OTHER_MONTHS, safe_divide(col("moved"), col("usual_spend"))
    )
    return monthly.withColumn("departure", deviation)


def flag_unusual_months(gold: DataFrame) -> DataFrame:
    """Return every customer-month with an anomaly ``score`` and a ``steady_category`` that ignores one-off spikes.

    The score is the month's deviation divided by the customer's typical deviation, or null with too little
    history. An unusual month's dominant category is a one-off if it is also the furthest above baseline and
    is not dominant in the previous or next active month. ``steady_category`` then falls back to the
    category with the highest baseline, even if the month has no cell for it.
    """
    deviations = materialize(monthly_deviations(gold))
    global_median = (
        measure(deviations, typical=percentile_approx("departure", 0.5))["typical"]
        or 0.0
    )
    customer_window = Window.partitionBy("customer_id")
    customer_median = percentile("departure", 0.5).over(customer_window)
    typical_deviation = (
        customer_median * col("months") + global_median * PRIOR_MONTHS
    ) / (col("months") + PRIOR_MONTHS)
    score = col("departure") / greatest(typical_deviation, lit(MIN_TYPICAL_DEVIATION))
    is_unusual = coalesce(score >= ANOMALY_THRESHOLD, lit(False))

    dominant = col("dominant_category")
    prev_dominant, next_dominant = (
        offset_fn(dominant).over(customer_window.orderBy("month"))
        for offset_fn in (lag, lead)
    )
    matches_adjacent_month = dominant.eqNullSafe(prev_dominant) | dominant.eqNullSafe(
        next_dominant
    )
    is_one_off = (
        is_unusual & (dominant == col("standout_category")) & ~matches_adjacent_month
    )
    return deviations.select(
        *CUSTOMER_MONTH_KEY,
        "spend",
        "usual_spend",
        "standout_category",
        score.alias("score"),
        is_unusual.alias("is_unusual"),
        dominant,
        when(is_one_off, col("usual_category"))
        .otherwise(dominant)
        .alias("steady_category"),
    )


def unusual_wallet_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months that deviate from the customer's baseline, so that one-off purchases don't change a segment."""
    return flag_unusual_months(load_gold(spark, data_dir))


def _nth_largest(index: Column) -> Column:
    return null_to_zero(get("largest_first", index.cast("int")))
