"""Changes in a customer's dominant category.

A "switch" has three definitions, which diverge when customers skip months or switch back: the first
and last months differ, two given months differ, or any two months differ. Each has its own function.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    when,
)

from spendcells.analytics.dominance import (
    monthly_top_categories,
    dominant_category_rows,
)
from spendcells.functions.dates import month_index
from spendcells.functions.numbers import money_sum
from spendcells.plans.layers import load_gold
from spendcells.schema import REPORT_MONTHS
from spendcells.sources.scratch import materialize

# The 1-based month number after which a switch is expected.
MID_PERIOD = REPORT_MONTHS // 2


def first_last_switches(gold: DataFrame) -> DataFrame:
    """Return customers whose dominant category differs between their first and last active months."""
    first_last_df = (
        dominant_category_rows(gold)
        .groupBy("customer_id")
        .agg(
            min_by("dominant_category", "month").alias("first_month_dominant"),
            max_by("dominant_category", "month").alias("last_month_dominant"),
        )
    )
    return first_last_df.where(
        col("first_month_dominant") != col("last_month_dominant")
    )


def count_switchers(gold: DataFrame) -> DataFrame:
    """Return the row count of ``first_last_switches`` as a single-row DataFrame."""
    return first_last_switches(gold).agg(count("*").alias("customers_who_switched"))


def indexed_top_categories(gold: DataFrame) -> DataFrame:
    """Return ``monthly_top_categories`` with ``month_no``, a 1-based index over the dataset's distinct months.

    Months after the reporting period get 0. The top categories are materialized once, and only
    the reporting period's month values are collected to the driver.
    """
    top_categories_df = materialize(monthly_top_categories(gold))
    months = [
        row.month
        for row in top_categories_df.select("month")
        .distinct()
        .orderBy("month")
        .take(REPORT_MONTHS)
    ]
    return top_categories_df.withColumn(
        "month_no", array_position(lit(months).cast("array<string>"), col("month"))
    )


def pivot_dominant_categories(top_categories_df: DataFrame) -> DataFrame:
    """Pivot ``indexed_top_categories`` output to one row per customer and one dominant category column per month."""
    month_cols = [
        F.max(when(col("month_no") == month_no, col("dom_by_spend"))).alias(
            f"month_{month_no}"
        )
        for month_no in range(1, REPORT_MONTHS + 1)
    ]
    return top_categories_df.groupBy("customer_id").agg(*month_cols)


def switches_after_months(
    top_categories_df: DataFrame, *month_numbers: int
) -> DataFrame:
    """Return the switches from each given month to the next in ``indexed_top_categories`` output.

    Switches across a gap in a customer's activity are excluded.
    """
    transitions_df = _pair_consecutive_months(
        top_categories_df, "dom_by_spend", col("month_no")
    )
    return transitions_df.where(
        col("from_no").isin(*month_numbers) & _is_switch()
    ).drop("from_no")


def within_half_switches(top_categories_df: DataFrame) -> DataFrame:
    """Return the switches within either half of the reporting period, where none are expected.

    Takes the output of ``indexed_top_categories``.
    """
    return switches_after_months(
        top_categories_df,
        *[month_no for month_no in range(1, REPORT_MONTHS) if month_no != MID_PERIOD],
    )


def switches_between(gold: DataFrame, from_month: str, to_month: str) -> DataFrame:
    """Return customers who are active in both given months and have a different dominant category in each."""
    return all_switches(gold.where(col("month").isin(from_month, to_month))).drop(
        "months_apart"
    )


def all_switches(gold: DataFrame) -> DataFrame:
    """Return every change of dominant category between a customer's successive active months."""
    months_apart = month_index(col("to_month")) - month_index(col("from_month"))
    transitions_df = _pair_consecutive_months(
        dominant_category_rows(gold),
        "dominant_category",
        row_number().over(_customer_month_window()),
    )
    return (
        transitions_df.where(_is_switch())
        .drop("from_no")
        .withColumn("months_apart", months_apart)
    )


def switch_flags() -> list[Column]:
    """Return aggregate expressions that flag switches and mismatches in a customer's ``monthly_top_categories``."""
    return [
        (min_by("dom_by_spend", "month") != max_by("dom_by_spend", "month")).alias(
            "first_last"
        ),
        (F.min("dom_by_spend") != F.max("dom_by_spend")).alias("any_change"),
        (count_if("disagrees") == REPORT_MONTHS).alias("always_disagrees"),
    ]


def customer_switch_flags(top_categories_df: DataFrame) -> DataFrame:
    """Aggregate ``indexed_top_categories`` output into per-customer ``switch_flags`` and a ``mid_period`` flag."""
    mid_period_category = when(
        col("month_no").isin(MID_PERIOD, MID_PERIOD + 1), col("dom_by_spend")
    )
    switched_mid_period = ~F.min(mid_period_category).eqNullSafe(
        F.max(mid_period_category)
    )
    return top_categories_df.groupBy("customer_id").agg(
        *switch_flags(), switched_mid_period.alias("mid_period")
    )


def switch_definition_overlap(top_categories_df: DataFrame) -> DataFrame:
    """Count customers in ``indexed_top_categories`` output per combination of the three switch definitions."""
    flags_df = customer_switch_flags(top_categories_df)
    return flags_df.groupBy("first_last", "mid_period", "any_change").agg(
        count("*").alias("customers")
    )


def category_transitions(gold: DataFrame) -> DataFrame:
    """Return month-to-month dominant category transition counts and probabilities, including self-transitions."""
    transitions_df = _pair_consecutive_months(
        dominant_category_rows(gold), "dominant_category", month_index(col("month"))
    )
    counts_df = transitions_df.groupBy(
        "from_month", "from_category", "to_category"
    ).agg(count("*").alias("customers"))
    from_category_total = F.sum("customers").over(
        Window.partitionBy("from_month", "from_category")
    )
    return counts_df.withColumn("probability", col("customers") / from_category_total)


def longest_category_streaks(gold: DataFrame) -> DataFrame:
    """Group each customer's active months into maximal streaks with the same dominant category.

    Inactive months do not end a streak.
    """
    is_streak_start = ~col("dominant_category").eqNullSafe(col("category_before"))
    return (
        dominant_category_rows(gold)
        .withColumn(
            "category_before", lag("dominant_category").over(_customer_month_window())
        )
        .withColumn(
            "spell_no",
            count_if(is_streak_start).over(_customer_month_window()).cast("int"),
        )
        .groupBy("customer_id", "spell_no", "dominant_category")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            count("*").alias("active_months"),
            money_sum("spend").alias("spend"),
            min_by("category_before", "month").alias("previous_category"),
        )
    )


def switchers_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers who changed dominant category between their first and last month."""
    return first_last_switches(load_gold(spark, data_dir))


def switcher_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who changed dominant category between their first and last month."""
    return count_switchers(load_gold(spark, data_dir))


def dominant_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each customer's dominant category over the first six months of the data."""
    return pivot_dominant_categories(indexed_top_categories(load_gold(spark, data_dir)))


def switchers_mid_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers whose dominant category changes between the third and the fourth month of the data."""
    return switches_after_months(
        indexed_top_categories(load_gold(spark, data_dir)), MID_PERIOD
    )


def unexpected_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes of dominant category within the two three-month periods that should be stable."""
    return within_half_switches(indexed_top_categories(load_gold(spark, data_dir)))


def dominant_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change of dominant category, including changes across inactive months."""
    return all_switches(load_gold(spark, data_dir))


def switch_definition_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how the three switch definitions classify customers."""
    return switch_definition_overlap(indexed_top_categories(load_gold(spark, data_dir)))


def dominant_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between dominant categories from each calendar month to the next."""
    return category_transitions(load_gold(spark, data_dir))


def dominant_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's history of streaks with the same dominant category."""
    return longest_category_streaks(load_gold(spark, data_dir))


def _customer_month_window() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy("month")


def _is_switch() -> Column:
    return col("from_category") != col("to_category")


def _pair_consecutive_months(
    monthly_df: DataFrame, category_col: str, month_no: Column
) -> DataFrame:
    """Pair each customer-month with the customer's previous one, keeping pairs whose ``month_no`` differs by one."""
    indexed_df = monthly_df.withColumn("to_no", month_no)
    return (
        indexed_df.select(
            "customer_id",
            lag("month").over(_customer_month_window()).alias("from_month"),
            col("month").alias("to_month"),
            lag(category_col).over(_customer_month_window()).alias("from_category"),
            col(category_col).alias("to_category"),
            lag("to_no").over(_customer_month_window()).alias("from_no"),
            "to_no",
        )
        .where(col("to_no") == col("from_no") + 1)
        .drop("to_no")
    )
