"""Argmax and top-N per group, and exact global row numbering."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    split,
    struct,
    when,
)

from spendcells.sources.scratch import materialize

# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def argmax_struct(label_col: str, score: Column) -> Column:
    """Aggregate to a struct whose ``label`` is the result of ``argmax_label``. Higher-scoring structs sort first."""
    entry = struct((-score).alias("rank"), col(label_col).alias("label"))
    return F.min(when(score.isNotNull(), entry))


def argmax_label(label_col: str, score: Column) -> Column:
    """Aggregate to the label with the highest non-null score, breaking ties by the smallest label."""
    return argmax_struct(label_col, score)["label"]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_by``, numbered from 1 in ``rank_col``.

    Spark applies the limit in every map task before the shuffle, so a skewed group stays small.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Number all rows from 1 by ``order_by``, which must be unique, without a single-partition sort.

    The rows are range-partitioned, sorted and materialized once. A row's number is its position in its
    partition plus the sizes of all preceding partitions; only those sizes are collected to the driver.
    """
    row_id = monotonically_increasing_id()
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_slot", row_id)
    )
    partition_id = shiftright("_slot", _ROW_BITS).cast("int")
    local_index = col("_slot").bitwiseAND(2**_ROW_BITS - 1)
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")[
        partition_id
    ]
    return sorted_df.select(*df.columns, (offset + local_index).alias(output_col))
