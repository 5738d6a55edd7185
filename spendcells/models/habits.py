"""Customer-month features. Each uses only data from the current and earlier months."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    percentile,
    when,
)

from spendcells.analytics.dominance import dominant_category_rows
from spendcells.functions.dates import month_index
from spendcells.functions.numbers import null_to_zero, safe_divide
from spendcells.operators.task_sizes import spread, estimate_num_partitions
from spendcells.schema import CATEGORIES, CUSTOMER_MONTH_KEY

# Spend is modelled on a log scale; deviations from the customer's median are clipped to this magnitude.
MAX_LEVEL_GAP = 1.0
# Shrinkage prior: a share gets weight 0.5 at this many transactions in a month, or twice as many across all months.
PRIOR_TXNS = 4
# Each window needs its own sort and they all run in one stage, which takes about 3 kB per cell.
CELLS_PER_TASK = 50_000


def category_history_features(gold: DataFrame) -> DataFrame:
    """Compute current and historical features for all eight categories of each active customer-month.

    The label ``leads_next`` marks whether the category is dominant in the next calendar month.
    It is null if that month has no cells.
    """
    month_window = Window.partitionBy(*CUSTOMER_MONTH_KEY)
    history_window = Window.partitionBy("customer_id", "category").orderBy("month")
    current_features = {
        "share": null_to_zero(
            safe_divide(col("spend"), F.sum("spend").over(month_window))
        ),
        "visit_share": col("txns") / F.sum("txns").over(month_window),
        "activity": log(F.sum("txns").over(month_window)),
    }
    history_features = {
        "share_before": coalesce(lag("share").over(history_window), "share"),
        "led_before": coalesce(lag("leads").over(history_window), "share"),
        "mean_share": avg("share").over(history_window),
        "mean_visit_share": avg("visit_share").over(history_window),
        "lead_rate": (F.sum("leads").over(history_window) + 0.5)
        / (count("*").over(history_window) + 1),
        "leads_next": _next_month_value(col("leads"), history_window),
    }
    is_non_dominant = col("leads") == 0
    runner_up_features = {
        f"rival_{name}": F.max(when(is_non_dominant, col(name))).over(month_window)
        for name in ("share", "mean_share")
    }
    return (
        _densify_categories(gold)
        .withColumns(current_features)
        .withColumns(history_features)
        .withColumns(runner_up_features)
    )


def dominant_category_features(gold: DataFrame) -> DataFrame:
    """Return ``category_history_features`` for each month's dominant category, plus confidence-weighted features.

    A share based on few transactions is unreliable, so shares and margins are shrunk toward zero when counts are low.
    """
    month_window = Window.partitionBy(*CUSTOMER_MONTH_KEY)
    history_window = Window.partitionBy("customer_id", "category").orderBy("month")
    cumulative_features = {
        "all_txns": F.sum("txns").over(history_window),
        "all_spend": F.sum("spend").over(history_window),
        "usual_visits": log(avg("txns").over(history_window)),
    }

    def shrinkage_weight(txns_col: str, prior: int) -> Column:
        return F.sum(txns_col).over(month_window) / (
            F.sum(txns_col).over(month_window) + prior
        )

    history_weight = shrinkage_weight("all_txns", 2 * PRIOR_TXNS)
    spend_margin = col("all_spend") - F.max(
        when(col("leads") == 0, col("all_spend"))
    ).over(month_window)
    weighted_features = {
        "history_trust": history_weight,
        "firm_lead": (col("share") - col("rival_share"))
        * shrinkage_weight("txns", PRIOR_TXNS),
        "firm_mean_share": col("mean_share") * history_weight,
        "firm_mean_lead": (col("mean_share") - col("rival_mean_share"))
        * history_weight,
        "firm_money_lead": null_to_zero(
            safe_divide(spend_margin, F.sum("all_spend").over(month_window))
        )
        * history_weight,
        **{name: (col("category") == name).cast("double") for name in CATEGORIES},
    }
    return (
        category_history_features(gold)
        .withColumns(cumulative_features)
        .withColumns(weighted_features)
        .where(col("leads") == 1)
    )


def spend_history_features(gold: DataFrame) -> DataFrame:
    """Compute the running median spend (``usual``) and clipped deviations from it for each active customer-month.

    Monthly totals are transformed with asinh, which behaves like a logarithm but is defined for any sign.
    The label ``next_gap`` is the next calendar month's deviation, or null if that month has no cells.
    """
    history_window = Window.partitionBy("customer_id").orderBy("month")
    asinh_spend = asinh(col("customer_month_spend").cast("double"))

    def clipped_deviation(level: Column) -> Column:
        clipped = greatest(
            least(level - col("usual"), lit(MAX_LEVEL_GAP)), lit(-MAX_LEVEL_GAP)
        )
        return when(level.isNotNull(), clipped)

    spend_stats = dominant_category_rows(gold).withColumns(
        {
            "usual": percentile(asinh_spend, 0.5).over(history_window),
            "mean": avg(asinh_spend).over(history_window),
            "next": _next_month_value(asinh_spend, history_window),
        }
    )
    return spend_stats.select(
        *CUSTOMER_MONTH_KEY,
        col("customer_month_spend").alias("last_spend"),
        "usual",
        clipped_deviation(asinh_spend).alias("last_gap"),
        clipped_deviation(col("mean")).alias("mean_gap"),
        clipped_deviation(col("next")).alias("next_gap"),
    )


def _densify_categories(gold: DataFrame) -> DataFrame:
    """Return eight rows per customer-month, exploding its one dominant cell to zero-fill missing categories."""
    categories = when(col("is_dominant") == 1, lit(list(CATEGORIES))).otherwise(
        array("merchant_category")
    )
    is_source_category = col("category") == col("merchant_category")
    measures = {
        "spend": greatest("spend", lit(0)),
        "txns": col("txns"),
        "leads": col("is_dominant"),
    }
    return (
        spread(gold, estimate_num_partitions(gold, CELLS_PER_TASK), "customer_id")
        .withColumn("category", explode(categories))
        .groupBy(*CUSTOMER_MONTH_KEY, "category")
        .agg(
            *[
                null_to_zero(
                    F.sum(when(is_source_category, value.cast("double")))
                ).alias(name)
                for name, value in measures.items()
            ]
        )
    )


def _next_month_value(value: Column, window: WindowSpec) -> Column:
    index = month_index(col("month"))
    return when(lead(index).over(window) == index + 1, lead(value).over(window))
