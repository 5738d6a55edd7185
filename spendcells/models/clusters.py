"""Segment customers by their spend across all categories rather than by dominant category alone."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    avg,
    broadcast,
    col,
    concat,
    count,
    element_at,
    greatest,
    lit,
    transform,
    when,
    zip_with,
)

from spendcells.models.artifacts import save_model_and_result
from spendcells.operators.rows import create_literal_df
from spendcells.plans.layers import load_gold
from spendcells.schema import SORTED_CATEGORIES
from spendcells.sources.scratch import materialize, get_work_folder
from spendcells.sources.table import save

Vector = list[float]

# Distances within this tolerance of the minimum are ties, so rounding error never decides the centroid.
TIE_TOLERANCE = 1e-12
NUM_CATEGORIES = len(SORTED_CATEGORIES)


def wallet_shares(gold_df: DataFrame) -> DataFrame:
    """Compute each customer's category shares of spend (``wallet``) and of transactions (``visits``).

    Both are arrays in alphabetical category order. Negative category totals are clipped to 0, and
    customers without positive spend in any category are excluded.
    """

    def sum_by_category(col_name: str) -> Column:
        sums = [
            F.sum(when(col("merchant_category") == category, col(col_name)))
            for category in SORTED_CATEGORIES
        ]
        return transform(
            array(*sums), lambda total: greatest(total.cast("double"), lit(0.0))
        )

    totals_df = gold_df.groupBy("customer_id").agg(
        sum_by_category("spend").alias("wallet"),
        sum_by_category("txns").alias("visits"),
    )
    shares = {name: _l1_normalize(col(name)) for name in ("wallet", "visits")}
    return totals_df.where(array_max("wallet") > 0).withColumns(shares)


def assign_segments(wallets_df: DataFrame, centroids: dict[str, Vector]) -> DataFrame:
    """Add the ``segment`` whose centroid is nearest to each ``wallet``, breaking ties alphabetically."""
    segment_names = sorted(centroids)
    distances = transform(
        lit([centroids[name] for name in segment_names]),
        lambda c: _squared_distance(col("wallet"), c),
    )
    is_nearest = transform(
        "distances", lambda distance: distance - array_min("distances") <= TIE_TOLERANCE
    )
    nearest_segment = element_at(
        lit(segment_names), array_position(is_nearest, True).cast("int")
    )
    return (
        wallets_df.withColumn("distances", distances)
        .withColumn("segment", nearest_segment)
        .drop("distances")
    )


def refine_centroids(
    wallets_df: DataFrame, max_iterations: int = 10
) -> dict[str, Vector]:
    """Run Lloyd's algorithm from the eight one-hot category centroids. Each iteration collects only the eight means."""
    centroids = {
        category: [float(other == category) for other in SORTED_CATEGORIES]
        for category in SORTED_CATEGORIES
    }
    mean_wallet = _elementwise_mean("wallet", NUM_CATEGORIES)
    for _ in range(max_iterations):
        new_centroids = centroids | dict(
            assign_segments(wallets_df, centroids)
            .groupBy("segment")
            .agg(mean_wallet)
            .collect()
        )
        if new_centroids == centroids:
            break
        centroids = new_centroids
    return centroids


def behaviour_features(gold_df: DataFrame) -> DataFrame:
    """Build each customer's sixteen unscaled ``features`` for behaviour clustering."""
    return wallet_shares(gold_df).select(
        "customer_id", concat("wallet", "visits").alias("features")
    )


def assign_clusters(features_df: DataFrame, model: KMeansModel) -> DataFrame:
    """Add the predicted ``cluster`` to each ``behaviour_features`` row. Also works for unseen customers."""
    return model.transform(
        features_df.withColumn("vector", array_to_vector("features"))
    ).drop("vector")


def refine_segments(gold_df: DataFrame, folder: str) -> DataFrame:
    """Write the eight refined centroids to ``folder`` and return each customer's segment and its size."""
    wallets_df = materialize(wallet_shares(gold_df).drop("visits"))
    centroids = refine_centroids(wallets_df)
    save(
        create_literal_df(
            gold_df.sparkSession,
            centroids.items(),
            "segment string, wallet array<double>",
        ),
        f"{folder}/centres",
    )
    assignments_df = assign_segments(wallets_df, centroids)
    segment_sizes_df = assignments_df.groupBy("segment").agg(
        count("*").alias("segment_size")
    )
    return assignments_df.join(broadcast(segment_sizes_df), "segment").select(
        "customer_id", "segment", "segment_size"
    )


def cluster_customers(
    gold_df: DataFrame, folder: str, num_clusters: int = 12
) -> DataFrame:
    """Fit k-means on all customers, save the model and cluster profiles to ``folder``, and return the assignments.

    ``distance`` is the squared distance to the mean of the cluster's members.
    """
    features_df = materialize(behaviour_features(gold_df))
    if features_df.isEmpty():
        return create_literal_df(
            gold_df.sparkSession, [], "customer_id string, cluster int, distance double"
        )
    # Spark's block solver fails when there are fewer distinct points than clusters.
    estimator = KMeans(
        k=num_clusters,
        featuresCol="vector",
        predictionCol="cluster",
        seed=0,
        tol=1e-3,
        solver="row",
    )
    model = estimator.fit(
        features_df.select(array_to_vector("features").alias("vector"))
    )
    assignments_df = assign_clusters(features_df, model)
    mean_features = _elementwise_mean("features", 2 * NUM_CATEGORIES)
    profiles_df = assignments_df.groupBy("cluster").agg(
        count("*").alias("size"), mean_features.alias("mean")
    )
    profiles_df = save_model_and_result(profiles_df, "profiles", model, folder)
    distance = _squared_distance(col("features"), col("mean"))
    return assignments_df.join(broadcast(profiles_df), "cluster").select(
        "customer_id", "cluster", distance.alias("distance")
    )


def wallet_segment_refinement(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Refine the eight dominant-category segments by reassigning each customer to the nearest wallet-share centroid."""
    return refine_segments(load_gold(spark, data_dir), get_work_folder(spark, root))


def behaviour_clusters(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Cluster customers into up to twelve segments by their category shares of spend and visits."""
    return cluster_customers(load_gold(spark, data_dir), get_work_folder(spark, root))


def _array_sum(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def _l1_normalize(vector: Column) -> Column:
    return transform(vector, lambda value: value / _array_sum(vector))


def _squared_distance(a: Column, b: Column) -> Column:
    return _array_sum(zip_with(a, b, lambda x, y: (x - y) * (x - y)))


def _elementwise_mean(col_name: str, size: int) -> Column:
    return array(*[avg(col(col_name)[i]) for i in range(size)])
