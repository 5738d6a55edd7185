"""Look-alike audiences: score propagation from a seed segment over the bipartite customer-merchant graph."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col

from spendcells.operators.joins import join_skewed, repeated_join
from spendcells.operators.ranking import argmax_label
from spendcells.operators.task_sizes import small_scans
from spendcells.plans.layers import load_silver
from spendcells.sources.scratch import Materializer, materialize, scratch

# Weight of the merchant scores in a customer's score; the remaining weight goes to the seed indicator.
DAMPING = 0.85


def build_seeded_edges(
    silver: DataFrame, segment: str, materializer: Materializer = materialize
) -> DataFrame:
    """Build customer-merchant purchase edges, flagging customers whose top spend category is ``segment`` as seeds."""
    merchant_spend = materializer(
        silver.groupBy("customer_id", "merchant_id", "merchant_category").agg(
            F.sum("amount").alias("spend"), bool_or(col("amount") > 0).alias("bought")
        )
    )
    seed_flags = materializer(
        merchant_spend.groupBy("customer_id", "merchant_category")
        .agg(F.sum("spend").alias("spend"))
        .groupBy("customer_id")
        .agg(
            (argmax_label("merchant_category", col("spend")) == segment).alias(
                "is_seed"
            )
        )
    )
    edges = (
        merchant_spend.where("bought")
        .select("customer_id", "merchant_id")
        .dropna()
        .distinct()
    )
    return join_skewed(edges, seed_flags, "customer_id", probe=merchant_spend)


def propagate_scores(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Average scores from customers to merchants and back, ``iterations`` times, starting at 1 for seeds.

    Scores propagate only along edges, so the cost of a very popular merchant is linear in its degree
    rather than quadratic. Each iteration is materialized, which truncates the lineage and gives the next
    one size statistics for choosing a join strategy. Its output is deleted once the next one is written.
    """
    seed_score = col("is_seed").cast("double")
    score = (DAMPING * avg("value") + (1 - DAMPING) * seed_score).alias("score")
    with scratch(edges.sparkSession) as materializer, ExitStack() as iteration_cleanup:
        edges = materializer(edges)
        scored_edges = edges.withColumn("score", seed_score)
        customer_scores = scored_edges.drop("merchant_id").distinct()
        with repeated_join(edges, "customer_id") as join_on_customer, repeated_join(
            edges, "merchant_id"
        ) as join_on_merchant:
            for _ in range(iterations):
                with iteration_cleanup.pop_all():
                    materialize_iteration = iteration_cleanup.enter_context(
                        scratch(edges.sparkSession)
                    )
                    merchant_scores = materialize_iteration(
                        scored_edges.groupBy("merchant_id").agg(
                            avg("score").alias("value")
                        )
                    )
                    customer_scores = materialize_iteration(
                        join_on_merchant(merchant_scores)
                        .groupBy("customer_id", "is_seed")
                        .agg(score)
                    )
                scored_edges = join_on_customer(customer_scores.drop("is_seed"))
        return materialize(customer_scores)


def lookalike_audience(
    spark: SparkSession, data_dir: str, segment: str = "Travel"
) -> DataFrame:
    """Score customers from 0 to 1 by how much they shop at the same merchants as a spend segment."""
    with small_scans(spark), scratch(spark) as materializer:
        return propagate_scores(
            build_seeded_edges(load_silver(spark, data_dir), segment, materializer)
        )
