"""Partition the pairwise comparisons within a bucket into tiles of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from spendcells.operators.joins import join_skewed
from spendcells.sources.scratch import Materializer

# Composite key that identifies a tile.
TILE_COLUMNS = ("bucket", "tile_row", "tile_column")


def assign_tiles(
    left_df: DataFrame,
    right_df: DataFrame,
    salt_col: str,
    block_size: int,
    store: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Add ``TILE_COLUMNS`` to both DataFrames so that each left/right pair in a ``bucket`` shares exactly one tile.

    If one side of a bucket exceeds ``block_size`` rows, it is split by a hash of ``salt_col`` into blocks of
    roughly that size, and the other side is replicated for each block. No rows are dropped. Both inputs
    are scanned twice, so they should be materialized.
    """
    combined_df = left_df.select("bucket", lit(True).alias("is_left")).unionAll(
        right_df.select("bucket", lit(False))
    )
    block_counts_df = combined_df.groupBy("bucket").agg(
        ceil(count_if("is_left") / block_size).cast("int").alias("tile_rows"),
        ceil(count_if(~col("is_left")) / block_size).cast("int").alias("tile_columns"),
    )
    oversized_buckets_df = store(
        block_counts_df.where(col("tile_rows").cast("long") * col("tile_columns") > 1)
    )

    def add_tile_columns(
        df: DataFrame, split_axis: str, replicated_axis: str
    ) -> DataFrame:
        with_counts_df = join_skewed(df, oversized_buckets_df, "bucket", "left").fillna(
            1, ["tile_rows", "tile_columns"]
        )
        block_index = pmod(xxhash64(salt_col, "bucket"), col(f"{split_axis}s")).cast(
            "int"
        )
        replica_index = explode(sequence(lit(0), col(f"{replicated_axis}s") - 1))
        # Re-alias the columns to avoid ambiguous self-join references when both sides come from one DataFrame.
        return with_counts_df.select(*df.columns, block_index, replica_index).toDF(
            *df.columns, split_axis, replicated_axis
        )

    return add_tile_columns(left_df, "tile_row", "tile_column"), add_tile_columns(
        right_df, "tile_column", "tile_row"
    )
