"""Skew-tolerant deduplication to one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, spark_partition_id, when, xxhash64

SortOrder = Sequence[Column | str]


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Keep the first row for each key, sorted by ``order_by`` with nulls first. Null keys are grouped together.

    Spark drops duplicates in every map task before the shuffle, so each task emits a single row
    for a hot key. ``order_by`` must break ties between all non-identical rows.
    """
    return (
        df.withColumn("_place", _row_number_per_key(keys, order_by))
        .where(col("_place") == 1)
        .drop("_place")
    )


def flag_first(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, flag_col: str
) -> DataFrame:
    """Return all rows, with ``flag_col`` true on exactly one row per key: the first by ``order_by``.

    Rows are first ranked within their input partition, then only each partition's top rows are ranked
    against each other. The rest stay distributed, so no task holds all the duplicates of a hot key.
    """
    is_first = _row_number_per_key([*keys, "_slice"], order_by) == 1
    return (
        df.withColumn("_slice", spark_partition_id())
        .withColumn("_slice", when(~is_first, col("_slice")))
        .withColumn(flag_col, col("_slice").isNull() & is_first)
        .drop("_slice")
    )


def _row_number_per_key(keys: Sequence[str], order_by: SortOrder) -> Column:
    # Spark sorts on an 8-byte key prefix where it can. IDs share that prefix, so lead with their hash.
    return row_number().over(
        Window.partitionBy(xxhash64(*keys), *keys).orderBy(*order_by)
    )
