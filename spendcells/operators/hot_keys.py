"""Detecting the hot keys that would overload a task, so that skew handling applies only to them."""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, lit

# Fraction of rows to sample. It affects only load balancing, never results.
SAMPLE_FRACTION = 0.01
# Keys with fewer sampled rows than this are sampling noise, and too small to overload a task.
MIN_SAMPLED_ROWS = 10
# Each split of a hot key holds at most 1 / SPLITS_PER_PARTITION of an average shuffle partition.
SPLITS_PER_PARTITION = 4
# The target split size is at least 1 / MAX_SPLITS of all rows, regardless of the partition count.
MAX_SPLITS = 20_000

# Maps each hot key to the number of splits it needs.
SplitCounts = dict[Any, int]


def find_hot_keys(
    df: DataFrame, key: str, num_partitions: int | None = None
) -> SplitCounts:
    """Return the split count for each value of ``key``, including null, that is too large for a single split.

    Each hot key exceeds the target split size, so there are at most ``MAX_SPLITS`` of them. No other keys
    are collected to the driver. ``num_partitions`` defaults to the session's shuffle partition count.
    """
    num_partitions = num_partitions or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    total_splits = min(SPLITS_PER_PARTITION * num_partitions, MAX_SPLITS)
    sampled = df.select(key).sample(SAMPLE_FRACTION, seed=0)
    key_counts = sampled.groupBy(key).agg(count("*").alias("_rows"))
    num_splits = ceil(
        col("_rows") * total_splits / key_counts.agg(F.sum("_rows")).scalar()
    )
    return dict(
        key_counts.where((col("_rows") >= MIN_SAMPLED_ROWS) & (num_splits > 1))
        .select(key, num_splits)
        .collect()
    )


def is_hot_key(key: str, split_counts: SplitCounts) -> Column:
    """Return whether a row's ``key`` is a hot key. The result is never null."""
    return coalesce(
        col(key).isin([value for value in split_counts if value is not None]),
        lit(None in split_counts),
    )
