"""Distributed prefix sums in hash order, for groups that are far too large for a single task."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, struct

# Each group is split into at least this many hash ranges per shuffle partition.
RANGES_PER_PARTITION = 4


def with_prefix_sum(
    df: DataFrame,
    group_col: str,
    hash_col: str,
    tiebreak_col: str,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the exclusive prefix sum of ``value`` per group, ordered by ``hash_col`` and ``tiebreak_col``.

    ``hash_col`` holds a 64-bit hash, so its leading bits split each group into even ranges without
    sampling. Each range is sorted independently and offset by the total of the preceding ranges.
    The window over a whole group processes only those range totals. ``df`` is read twice, so it
    should be materialized.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = (RANGES_PER_PARTITION * num_partitions - 1).bit_length()
    range_id = shiftright(hash_col, 64 - range_bits)
    with_ranges = df.withColumn(
        "_range", struct(col(group_col).alias("group"), range_id.alias("number"))
    )

    range_totals = with_ranges.groupBy("_range").agg(F.sum(value).alias("_total"))
    group_window = Window.partitionBy("_range.group").orderBy("_range.number")
    range_offsets = range_totals.select(
        "_range", _exclusive_running_sum(col("_total"), group_window).alias("_start")
    )

    range_window = Window.partitionBy("_range").orderBy(hash_col, tiebreak_col)
    prefix_sum = col("_start") + _exclusive_running_sum(value, range_window)
    return with_ranges.join(range_offsets, "_range").select(
        *df.columns, prefix_sum.alias(output_col)
    )


def _exclusive_running_sum(value: Column, window: WindowSpec) -> Column:
    return (
        F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - value
    )
