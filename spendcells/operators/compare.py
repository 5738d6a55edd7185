"""Diffing DataFrames, and pairing the before and after images of changed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when


def count_differences(
    left: DataFrame, right: DataFrame, left_count_col: str, right_count_col: str
) -> DataFrame:
    """Return the distinct rows whose counts differ between the DataFrames, with both counts. Comparison is null-safe.

    This is the multiset difference in both directions, computed with one pre-aggregated shuffle.
    """
    combined = left.withColumn("_left", lit(True)).unionByName(
        right.withColumn("_left", lit(False))
    )
    return (
        combined.groupBy(*left.columns)
        .agg(
            count_if("_left").alias(left_count_col),
            count_if(~col("_left")).alias(right_count_col),
        )
        .where(col(left_count_col) != col(right_count_col))
    )


def pair_changes(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], is_old: Column
) -> DataFrame:
    """Pair each key's old and new row as the structs ``old`` and ``new``, keeping only keys whose values differ.

    ``change_type`` is 'insert' if there is no old row, 'delete' if there is no new row, and 'update' otherwise.
    """
    row_image = struct(*value_cols)
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        df.groupBy(*keys)
        .agg(
            F.max(when(is_old, row_image)).alias("old"),
            F.max(when(~is_old, row_image)).alias("new"),
        )
        .where(~old.eqNullSafe(new))
        .withColumn("change_type", change_type)
    )
