"""Customer segments, RFM scores and audiences for marketing."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc,
    lit,
    posexplode,
    unix_date,
    when,
)

from spendcells.analytics.dominance import monthly_top_categories
from spendcells.analytics.shares import Period
from spendcells.analytics.switches import switch_flags
from spendcells.functions.numbers import to_money, money_sum, null_to_zero
from spendcells.operators.checks import measure
from spendcells.operators.ranking import (
    argmax_struct,
    top_n_per_group,
    with_global_row_number,
)
from spendcells.plans.layers import load_customers, load_gold, load_customer_summary
from spendcells.sources.scratch import materialize, get_work_folder
from spendcells.sources.table import save

MAX_RFM_SCORE = 5


def segment_records(gold: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Return one record per customer with their top categories by spend and by count, and their switching behaviour."""
    customer_category_window = Window.partitionBy("customer_id", "merchant_category")
    with_totals_df = gold.repartition("customer_id").withColumns(
        {
            "category_spend": F.sum("spend").over(customer_category_window),
            "category_txns": F.sum("txns").over(customer_category_window),
        }
    )
    monthly_df = monthly_top_categories(
        with_totals_df,
        F.sum("txns").alias("txns"),
        F.sum("spend").alias("spend"),
        argmax_struct("merchant_category", col("category_spend")).alias("most_spent"),
        argmax_struct("merchant_category", col("category_txns")).alias("most_visited"),
    )
    active_customers_df = monthly_df.groupBy("customer_id").agg(
        count("*").alias("active_months"),
        F.sum("txns").alias("txns"),
        F.sum("spend").alias("net_spend"),
        F.min("most_spent")["label"].alias("spend_segment"),
        F.min("most_visited")["label"].alias("visit_segment"),
        *switch_flags(),
    )
    behaviour = (
        when(col("active_months").isNull(), "inactive")
        .when(col("first_last"), "switcher")
        .when(col("always_disagrees"), "split")
        .when(~col("any_change"), "loyal")
        .otherwise("mixed")
    )
    return customers_df.join(active_customers_df, "customer_id", "left").select(
        "customer_id",
        null_to_zero("active_months").alias("active_months"),
        null_to_zero("txns").alias("txns"),
        to_money(null_to_zero("net_spend")).alias("net_spend"),
        "spend_segment",
        "visit_segment",
        behaviour.alias("behaviour"),
    )


def top_customers(gold: DataFrame, period: Period, size: int) -> DataFrame:
    """Return the top ``size`` customers by positive net spend in ``period`` for each city and category."""
    totals_df = (
        gold.where(col("month").between(*period))
        .groupBy("customer_id", "city", "merchant_category")
        .agg(money_sum("spend").alias("net_spend"), F.sum("txns").alias("txns"))
        .where(col("net_spend") > 0)
    )
    order_by = [desc("net_spend"), asc("customer_id")]
    ranked_df = top_n_per_group(
        totals_df, ["city", "merchant_category"], order_by, size, "audience_rank"
    )
    return ranked_df.select(
        "city", "merchant_category", "audience_rank", "customer_id", "net_spend", "txns"
    )


def rfm_values(silver: DataFrame) -> DataFrame:
    """Return each customer's last transaction date (``last_day``, in epoch days), transaction count and net spend."""
    return silver.groupBy("customer_id").agg(
        F.max(unix_date(col("txn_date").cast("date"))).alias("last_day"),
        count("*").alias("txns"),
        money_sum("amount").alias("net_spend"),
    )


def rfm_scores(rfm_df: DataFrame) -> DataFrame:
    """Score ``rfm_values`` output from 1 to 5 on recency, frequency and monetary value, using exact quintiles.

    The score increases by one for each quintile boundary that the value exceeds. Only twelve
    boundaries are needed, so they come from one distributed sort instead of a single-partition window.
    """
    customers_df = materialize(rfm_df)
    stats = measure(customers_df, size=count("*"), last_day=F.max("last_day"))
    score_to_metric = {"r_score": "last_day", "f_score": "txns", "m_score": "net_spend"}
    boundaries = _quintile_boundaries(
        customers_df, list(score_to_metric.values()), stats["size"]
    )

    def compute_score(metric: str) -> Column:
        return sum(
            ((col(metric) > boundary).cast("int") for boundary in boundaries[metric]),
            lit(1),
        )

    return customers_df.select(
        "customer_id",
        (lit(stats["last_day"]) - col("last_day")).cast("int").alias("recency_days"),
        "txns",
        "net_spend",
        *[
            compute_score(metric).alias(score_col)
            for score_col, metric in score_to_metric.items()
        ],
    )


def customer_segments(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write one segment record per customer, including inactive customers, and return the table."""
    segments_df = segment_records(
        load_gold(spark, data_dir), load_customers(spark, data_dir)
    )
    return save(segments_df, f"{get_work_folder(spark, root)}/customer_segments")


def offer_audiences(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    period: Period = ("2025-04", "2025-06"),
    size: int = 100,
) -> DataFrame:
    """Write the top customers per city and category, partitioned by category, and return the table."""
    audiences_df = top_customers(load_gold(spark, data_dir), period, size)
    return save(
        audiences_df,
        f"{get_work_folder(spark, root)}/offer_audiences",
        partition_by=["merchant_category"],
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every active customer on recency, frequency and monetary value relative to the customer base."""
    return rfm_scores(load_customer_summary(spark, data_dir, rfm_values))


def _quintile_boundaries(
    customers_df: DataFrame, columns: list[str], size: int
) -> dict[str, list]:
    """Return the exact 20th, 40th, 60th and 80th percentiles of each column, where ``size`` is the row count."""
    unpivoted = posexplode(array(*[to_money(col(name)) for name in columns])).alias(
        "column", "value"
    )
    boundary_ranks = {
        name: [
            index * size + (quintile * size + MAX_RFM_SCORE - 1) // MAX_RFM_SCORE
            for quintile in range(1, MAX_RFM_SCORE)
        ]
        for index, name in enumerate(columns)
    }
    # Include customer_id in the sort key so that a heavily skewed value can span several range partitions.
    order_by = [col("column"), col("value"), col("customer_id")]
    ranked_df = with_global_row_number(
        customers_df.select("customer_id", unpivoted), order_by, "place"
    )
    value_by_rank = {
        row.place: row.value
        for row in ranked_df.where(
            col("place").isin(sum(boundary_ranks.values(), []))
        ).collect()
    }
    return {
        name: [value_by_rank[rank] for rank in ranks if rank in value_by_rank]
        for name, ranks in boundary_ranks.items()
    }
