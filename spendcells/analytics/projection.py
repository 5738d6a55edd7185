"""Segment size projections using a Markov chain over dominant categories."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lead, struct, when

from spendcells.functions.dates import month_index
from spendcells.operators.rows import create_literal_df
from spendcells.plans.layers import load_gold


def category_flows(gold: DataFrame) -> DataFrame:
    """Count transitions from each dominant category to that of the next calendar month.

    ``next_category`` is null for Gold rows that are not dominant or whose customer is inactive in
    the next month. ``latest`` holds each group's latest month and its count of dominant rows in
    that month. The result has at most 72 rows.
    """
    is_dominant = col("is_dominant") == 1
    month_idx = month_index(col("month"))
    customer_window = Window.partitionBy("customer_id", "is_dominant").orderBy("month")
    has_transition = is_dominant & (
        lead(month_idx).over(customer_window) == month_idx + 1
    )
    return (
        gold.withColumn(
            "next_category",
            when(has_transition, lead("merchant_category").over(customer_window)),
        )
        .groupBy("merchant_category", "next_category", "month")
        .agg(count_if(is_dominant).alias("customers"))
        .groupBy("merchant_category", "next_category")
        .agg(
            F.sum("customers").alias("customers"),
            F.max(struct("month", "customers")).alias("latest"),
        )
    )


def project_segment_sizes(gold: DataFrame, months: int = 12) -> DataFrame:
    """Project the expected customers per dominant category, from the latest Gold month to ``months`` ahead.

    Transition probabilities are pooled over all months. A category with no observed outgoing
    transitions, including self-transitions, is treated as an absorbing state.
    """
    transitions = category_flows(gold).collect()
    categories = sorted({row.merchant_category for row in transitions})
    latest_month = max((row.latest.month for row in transitions), default=None)
    segment_sizes, transition_counts = np.zeros(len(categories)), np.zeros(
        (len(categories), len(categories))
    )
    for row in transitions:
        from_idx = categories.index(row.merchant_category)
        if row.latest.month == latest_month:
            segment_sizes[from_idx] += row.latest.customers
        if row.next_category:
            transition_counts[from_idx, categories.index(row.next_category)] = (
                row.customers
            )
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    projected_rows = []
    for months_ahead in range(months + 1):
        projected_rows += [
            (months_ahead, category, float(size))
            for category, size in zip(categories, segment_sizes)
        ]
        segment_sizes = segment_sizes @ transition_matrix
    schema = "months_ahead int, merchant_category string, expected_customers double"
    return create_literal_df(gold.sparkSession, projected_rows, schema)


def segment_size_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the size of each dominant-category segment twelve months ahead from the observed transition rates."""
    return project_segment_sizes(load_gold(spark, data_dir))
