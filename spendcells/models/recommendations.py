"""Recommendations of merchants that a customer has not visited yet, for personalized offers.

A merchant's score is the probability that the customer's next new merchant is in its category, times
the probability of that merchant within the category. All customers therefore share one ranking per
category, and the search depth is bounded by the list length plus the number of merchants the customer
has visited in that category. Searching to that depth gives the exact top N without a cross join of
customers and merchants.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    bit_or,
    bool_or,
    broadcast,
    call_function,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    getbit,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from spendcells.functions.numbers import null_to_zero
from spendcells.models.artifacts import report_metrics
from spendcells.operators.checks import measure
from spendcells.operators.joins import join_skewed
from spendcells.operators.parallel import run_in_parallel
from spendcells.operators.ranking import (
    argmax_label,
    top_n_per_group,
    with_global_row_number,
)
from spendcells.operators.rows import expand_ranges, create_literal_df
from spendcells.operators.task_sizes import small_scans, spread, estimate_num_partitions
from spendcells.plans.gold import with_month
from spendcells.plans.layers import load_silver
from spendcells.sources.scratch import materialize, get_work_folder
from spendcells.sources.table import save

NUM_RECOMMENDATIONS = 10
RECOMMENDATION_SCHEMA = (
    "customer_id string, offer_rank int, merchant_id string, score double"
)
# Category preferences are smoothed toward the global distribution, with a prior worth this many purchases.
PRIOR_PURCHASES = 2
# A customer's visits to a category's top merchants fit in a 64-bit mask, so these need no join with the history.
TOP_MERCHANTS_PER_CATEGORY = 64
# Target number of customers per task when ranking candidates.
CUSTOMERS_PER_TASK = 10_000


def merchant_profiles(history: DataFrame) -> DataFrame:
    """Return each merchant's number of ``customers`` and the most common ``category`` among them."""
    return (
        history.groupBy("merchant_id", "merchant_category")
        .count()
        .groupBy("merchant_id")
        .agg(
            argmax_label("merchant_category", col("count")).alias("category"),
            F.sum("count").alias("customers"),
        )
    )


def recommend(
    history: DataFrame, merchants: DataFrame, length: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each customer's top ``length`` unvisited merchants, or all of them if there are fewer.

    ``history`` holds the ``purchases`` per customer and merchant, and ``merchants`` holds the merchant profiles.
    """
    ranked = with_global_row_number(
        merchants, [asc("category"), desc("customers"), asc("merchant_id")], "place"
    )
    ranked_history = join_skewed(history, ranked, "merchant_id")
    visited = materialize(
        ranked_history.select("customer_id", "category", "place", "purchases")
    )
    category_stats = (
        ranked.groupBy("category")
        .agg(
            F.min("place").alias("first"),
            F.max("place").alias("last"),
            F.sum("customers").alias("links"),
        )
        .collect()
    )
    if not category_stats:
        return create_literal_df(history.sparkSession, [], RECOMMENDATION_SCHEMA)
    total_pairs = sum(stats.links for stats in category_stats)

    def build_candidate_range(stats: Row) -> Column:
        """Build an aggregate for a customer's candidate rank range, score weight and visited mask in one category."""
        in_category = col("category") == stats.category
        smoothed_purchases = (
            null_to_zero(F.sum(when(in_category, col("purchases"))))
            + PRIOR_PURCHASES * stats.links / total_pairs
        )
        offset = (col("place") - stats.first).cast("int")
        visited_bit = when(
            in_category & (offset < TOP_MERCHANTS_PER_CATEGORY),
            call_function("shiftleft", lit(1).cast("bigint"), offset),
        )
        return struct(
            lit(stats.first).cast("bigint").alias("first"),
            least(
                count_if(in_category) + stats.first + length - 1, lit(stats.last)
            ).alias("last"),
            (
                smoothed_purchases
                / (F.sum("purchases") + PRIOR_PURCHASES)
                / stats.links
            ).alias("weight"),
            null_to_zero(bit_or(visited_bit)).alias("used_bits"),
        )

    candidate_ranges = materialize(
        visited.groupBy("customer_id").agg(
            array(*map(build_candidate_range, category_stats)).alias("ranges")
        )
    )
    head_candidates = _head_candidates(
        candidate_ranges, ranked, [stats.first for stats in category_stats]
    )
    candidates = head_candidates.unionByName(
        _tail_candidates(candidate_ranges, ranked, visited)
    )
    scored = candidates.withColumn("score", col("weight") * col("customers"))
    top_n = top_n_per_group(
        scored,
        ["customer_id"],
        [desc("score"), asc("merchant_id")],
        length,
        "offer_rank",
    )
    return top_n.select("customer_id", "offer_rank", "merchant_id", "score")


def hit_rate(recommendations: DataFrame, first_purchases: DataFrame) -> float | None:
    """Return the fraction of customers who made a first purchase at a merchant recommended to them.

    Only customers with both recommendations and a first purchase at a known merchant are counted.
    """
    joined = first_purchases.join(
        recommendations, ["customer_id", "merchant_id"], "left"
    )
    hits = joined.groupBy("customer_id").agg(
        (count("offer_rank") > 0).cast("double").alias("hit")
    )
    eligible = hits.join(
        recommendations.where(col("offer_rank") == 1), "customer_id", "left_semi"
    )
    return measure(eligible, rate=avg("hit"))["rate"]


def build_offer_lists(silver: DataFrame, folder: str, holdout_month: str) -> DataFrame:
    """Build recommendations from the purchases before ``holdout_month``, write them to ``folder`` and return them.

    The holdout hit rate is reported alongside a baseline that recommends the most popular unvisited merchants.
    """
    spark = silver.sparkSession
    is_training = col("month") < holdout_month
    purchases = with_month(silver).where(col("amount") > 0).dropna(subset="merchant_id")
    interactions = materialize(
        purchases.groupBy("customer_id", "merchant_id").agg(
            count_if(is_training).alias("purchases"),
            F.min(when(is_training, col("merchant_category"))).alias(
                "merchant_category"
            ),
            bool_or(col("month") == holdout_month).alias("in_holdout"),
        )
    )
    history = interactions.where(col("purchases") > 0)
    merchants = materialize(merchant_profiles(history))
    new_interactions = interactions.where(col("in_holdout") & (col("purchases") == 0))
    first_purchases = join_skewed(
        new_interactions, merchants, "merchant_id", "left_semi"
    )

    def save_and_evaluate_recommendations() -> tuple[DataFrame, float | None]:
        saved = save(recommend(history, merchants), f"{folder}/recommendations")
        return saved, hit_rate(saved, first_purchases)

    def evaluate_popularity_baseline() -> float | None:
        return hit_rate(
            recommend(history, merchants.withColumn("category", lit("any"))),
            first_purchases,
        )

    (recommendations, model_hit_rate), baseline_hit_rate = run_in_parallel(
        spark, save_and_evaluate_recommendations, evaluate_popularity_baseline
    )
    report_metrics(
        spark, folder, hit_rate=model_hit_rate, baseline_hit_rate=baseline_hit_rate
    )
    return recommendations


def merchant_recommendations(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Recommend ten merchants that each customer has not visited yet, for personalized offers."""
    with small_scans(spark):
        return build_offer_lists(
            load_silver(spark, data_dir),
            get_work_folder(spark, root),
            holdout_month="2025-06",
        )


def _head_candidates(
    candidate_ranges: DataFrame, ranked: DataFrame, start_ranks: list[int]
) -> DataFrame:
    """Generate candidates from each category's top ``TOP_MERCHANTS_PER_CATEGORY`` merchants.

    Candidates are generated after partitioning by customer, so they stay in that customer's partition.
    """
    start_rank, rank = col("first"), col("place")
    top_merchants = ranked.where(
        exists(
            lit(start_ranks),
            lambda start: (rank - start).between(0, TOP_MERCHANTS_PER_CATEGORY - 1),
        )
    )
    return (
        spread(
            candidate_ranges,
            estimate_num_partitions(candidate_ranges, CUSTOMERS_PER_TASK),
            "customer_id",
        )
        .select("customer_id", inline("ranges"))
        .withColumn(
            "place",
            explode(
                sequence(
                    start_rank,
                    least("last", start_rank + TOP_MERCHANTS_PER_CATEGORY - 1),
                )
            ),
        )
        .where(getbit("used_bits", (rank - start_rank).cast("int")) == 0)
        .select("customer_id", "weight", "place")
        .join(broadcast(top_merchants), "place")
    )


def _tail_candidates(
    candidate_ranges: DataFrame, ranked: DataFrame, visited: DataFrame
) -> DataFrame:
    """Generate the lower-ranked candidates, needed only for customers who visited many merchants in a category."""
    ranges = candidate_ranges.select("customer_id", inline("ranges")).drop("used_bits")
    tail_ranges = ranges.withColumn(
        "first", col("first") + TOP_MERCHANTS_PER_CATEGORY
    ).where(col("first") <= col("last"))
    candidates = expand_ranges(tail_ranges, "first", "last", "place")
    unvisited = candidates.join(visited, ["customer_id", "place"], "left_anti")
    return join_skewed(unvisited, ranked, "place", probe=candidates)
