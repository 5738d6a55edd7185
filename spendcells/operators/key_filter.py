"""Bloom filter pruning, to avoid shuffling rows that cannot match a set of keys.

The keys are broadcast as a Bloom filter of bounded size. It has no false negatives, and false positives
go through the exact join with the true matches. Too many keys therefore affect performance, never correctness.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

from spendcells.functions.numbers import null_to_zero
from spendcells.operators.joins import fits_broadcast, join_null_safe

# Maximum filter size in 64-bit words, stored one per row. Each key sets three bits in a single word.
BLOOM_FILTER_WORDS = 1 << 20
# Upper bound on the average keys per word when sizing a filter by key count, until it reaches its maximum size.
KEYS_PER_WORD = 8


def split_by_bloom_filter(
    df: DataFrame, *key_sets: DataFrame, key_count: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match one of the ``key_sets`` and rows that definitely match none.

    Each key set has a subset of the columns of ``df``. Matching is null-safe. ``df`` is read twice but not shuffled.
    Pass the size of the largest set as ``key_count`` to make the filter no larger than necessary.
    """
    num_words = (
        BLOOM_FILTER_WORDS
        if key_count is None
        else min(1 << (key_count // KEYS_PER_WORD).bit_length(), BLOOM_FILTER_WORDS)
    )
    flagged = df.withColumn("_found", lit(False))
    dtypes = dict(df.dtypes)
    for keys_df in key_sets:
        word_index, mask = _bloom_word_and_mask(
            [col(name).try_cast(dtypes[name]) for name in keys_df.columns], num_words
        )
        bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        might_match = col("_found") | (null_to_zero("_bits").bitwiseAND(mask) == mask)
        probed = flagged.join(
            broadcast(bloom_filter), word_index == col("_word"), "left"
        )
        flagged = probed.withColumn("_found", might_match).drop("_word", "_bits")
    return flagged.where("_found").drop("_found"), flagged.where(~col("_found")).drop(
        "_found"
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop most non-matching rows of a large ``df`` before a join with the materialized ``keys_df``.

    Matching rows are always kept. A DataFrame small enough to broadcast is returned unchanged.
    """
    return (
        df
        if fits_broadcast(df)
        else split_by_bloom_filter(df, keys_df, key_count=keys_df.count())[0]
    )


def semi_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return exactly the rows that match a row of ``keys_df`` on all of its columns. Matching is null-safe."""
    candidates = (
        df
        if fits_broadcast(keys_df) or fits_broadcast(df)
        else split_by_bloom_filter(df, keys_df)[0]
    )
    return join_null_safe(candidates, keys_df.distinct(), keys_df.columns, "left_semi")


def anti_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return exactly the rows that ``semi_join_keys`` excludes."""
    if fits_broadcast(keys_df) or fits_broadcast(df):
        return join_null_safe(df, keys_df, keys_df.columns, "left_anti")
    candidates, unmatched = split_by_bloom_filter(df, keys_df)
    return join_null_safe(
        candidates, keys_df, keys_df.columns, "left_anti"
    ).unionByName(unmatched)


def _bloom_word_and_mask(
    key_cols: Sequence[Column], num_words: int
) -> tuple[Column, Column]:
    key_hash = xxhash64(*key_cols)
    one = lit(1).cast("bigint")
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    ]
    bit_masks = [
        call_function("shiftleft", one, position) for position in bit_positions
    ]
    return key_hash.bitwiseAND(num_words - 1), reduce(
        lambda left, right: left.bitwiseOR(right), bit_masks
    )
