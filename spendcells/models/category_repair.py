"""Predict categories for transactions whose category is missing or invalid."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count_if,
    element_at,
    lit,
    when,
)

from spendcells.functions.numbers import null_to_zero
from spendcells.models.artifacts import report_metrics
from spendcells.operators.checks import measure
from spendcells.operators.joins import join_skewed
from spendcells.operators.parallel import run_in_parallel
from spendcells.plans.layers import load_validated_transactions
from spendcells.schema import SORTED_CATEGORIES
from spendcells.sources.scratch import materialize, get_work_folder
from spendcells.sources.table import save

PROPOSAL_COLUMNS = (
    "txn_id",
    "row_kind",
    "actual_category",
    "predicted_category",
    "confidence",
)


def category_counts(training_df: DataFrame, *keys: str) -> DataFrame:
    """Count transactions by category for each non-null key, as a ``counts`` array in alphabetical category order."""
    counts = array(
        *[
            count_if(col("merchant_category") == category)
            for category in SORTED_CATEGORIES
        ]
    )
    return training_df.groupBy(*keys).agg(counts.alias("counts")).dropna()


def propose_categories(
    df: DataFrame,
    merchant_counts_df: DataFrame,
    customer_counts_df: DataFrame,
    global_counts: list[int],
) -> DataFrame:
    """Add ``predicted_category`` and ``confidence``, given the merchant and customer ``category_counts``.

    Predictions use the merchant's category distribution, smoothed towards the customer's, which is in turn
    smoothed towards the global one. Missing, new or rare merchants thus back off to the customer's history.
    """
    joined_df = join_skewed(
        df,
        merchant_counts_df.withColumnRenamed("counts", "by_merchant"),
        "merchant_id",
        "left",
    )
    joined_df = join_skewed(
        joined_df,
        customer_counts_df.withColumnRenamed("counts", "by_customer"),
        "customer_id",
        "left",
        probe=df,
    )
    global_prior = lit(
        [
            (count + 1) / (sum(global_counts) + len(global_counts))
            for count in global_counts
        ]
    )
    max_probability = array_max("chances")
    top_category = element_at(
        lit(list(SORTED_CATEGORIES)),
        array_position("chances", max_probability).cast("int"),
    )
    return (
        joined_df.withColumn(
            "chances", _smoothed_distribution("by_customer", global_prior)
        )
        .withColumn("chances", _smoothed_distribution("by_merchant", col("chances")))
        .withColumns(
            {"predicted_category": top_category, "confidence": max_probability}
        )
        .drop("by_merchant", "by_customer", "chances")
    )


def repair_categories(
    validated_df: DataFrame, folder: str, holdout_from: str
) -> DataFrame:
    """Propose a category for each row rejected as ``unknown_category``; save the proposals to ``folder`` and return them.

    The model is trained on accepted transactions dated before ``holdout_from``. The remaining accepted
    transactions form the holdout set: they also get proposals, made without their labels, to report accuracy.
    """
    spark = validated_df.sparkSession
    is_accepted = col("reason").isNull()
    row_kind = (
        when(is_accepted & (col("txn_date") < holdout_from), "training")
        .when(is_accepted, "holdout")
        .when(col("reason") == "unknown_category", "repair")
    )
    transactions_df = materialize(
        validated_df.select(
            "txn_id",
            "customer_id",
            "merchant_id",
            "merchant_category",
            row_kind.alias("row_kind"),
        )
    )
    training_df = transactions_df.where(col("row_kind") == "training")
    training_counts = run_in_parallel(
        spark,
        lambda: save(
            category_counts(training_df, "merchant_id"), f"{folder}/merchant_counts"
        ),
        lambda: save(
            category_counts(training_df, "customer_id"), f"{folder}/customer_counts"
        ),
        lambda: category_counts(training_df).first().counts,
    )
    inference_df = transactions_df.where(
        col("row_kind") != "training"
    ).withColumnRenamed("merchant_category", "actual_category")
    proposals_df = save(
        propose_categories(inference_df, *training_counts).select(*PROPOSAL_COLUMNS),
        f"{folder}/proposals",
    )
    is_correct = col("predicted_category") == col("actual_category")
    report_metrics(
        spark, folder, **measure(proposals_df, accuracy=avg(is_correct.cast("double")))
    )
    return proposals_df


def category_repair(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Propose categories for transactions quarantined without a valid one. The silver layer is not modified."""
    return repair_categories(
        load_validated_transactions(spark, data_dir),
        get_work_folder(spark, root),
        holdout_from="2025-06-01",
    )


def _smoothed_distribution(counts_col: str, prior: Column) -> Column:
    """Convert counts to probabilities, adding ``prior`` as one pseudo-observation."""
    counts = [null_to_zero(col(counts_col)[i]) for i in range(len(SORTED_CATEGORIES))]
    total = sum(counts, lit(1))
    return array(*[(count + prior[i]) / total for i, count in enumerate(counts)])
