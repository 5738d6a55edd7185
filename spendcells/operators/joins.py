"""Joins that stay balanced under key skew."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from spendcells.operators.hot_keys import SplitCounts, find_hot_keys
from spendcells.operators.rows import create_literal_df

_SALT_COLUMN = "_salt"


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    extra_condition: Column | None = None,
) -> DataFrame:
    """Join on null-safe equality of ``keys`` and on ``extra_condition``. Supports inner and all left join types."""
    right_keys = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    condition = reduce(
        and_,
        (
            key_conditions
            if extra_condition is None
            else [*key_conditions, extra_condition]
        ),
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the frame's estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def join_skewed(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join facts that may be skewed on ``key`` to a dimension with few rows per key.

    Supports inner and all left join types. The dimension is broadcast if it is within the broadcast
    threshold. Otherwise hot keys are salted, and only their dimension rows are replicated. Hot keys are
    detected in ``probe``, a cheaper DataFrame with the same skew, or in the facts if it is omitted.
    """
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), key, how)
    split_counts = find_hot_keys(facts if probe is None else probe, key)
    if not split_counts:
        return facts.join(dimension, key, how)
    return _join_salted(
        _add_salt(facts, key, split_counts), dimension, key, split_counts, how
    )


@contextmanager
def repeated_join(
    facts: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that performs an inner ``join_skewed`` of the same facts with successive dimensions.

    The first time a dimension is too large to broadcast, the facts are salted, partitioned, sorted and
    cached. From then on only the dimensions are shuffled.
    """
    with ExitStack() as cleanup:

        @cache
        def prepare_salted_facts() -> tuple[DataFrame, SplitCounts]:
            split_counts = find_hot_keys(facts, key)
            salted = (
                _add_salt(facts, key, split_counts)
                .repartition(key, _SALT_COLUMN)
                .sortWithinPartitions(key, _SALT_COLUMN)
                .persist()
            )
            cleanup.callback(salted.unpersist)
            # Spark reuses a cached DataFrame's partitioning only once the cache is materialized.
            salted.count()
            return salted, split_counts

        def join(dimension: DataFrame) -> DataFrame:
            if fits_broadcast(dimension):
                return facts.join(broadcast(dimension), key)
            salted, split_counts = prepare_salted_facts()
            return _join_salted(salted, dimension, key, split_counts, "inner")

        yield join


def _add_salt(facts: DataFrame, key: str, split_counts: SplitCounts) -> DataFrame:
    """Add a salt derived from the input partition ID, so that even identical rows are distributed."""
    return (
        _with_split_counts(facts, key, split_counts)
        .withColumn(_SALT_COLUMN, spark_partition_id() % col("_pieces"))
        .drop("_pieces")
    )


def _join_salted(
    salted: DataFrame,
    dimension: DataFrame,
    key: str,
    split_counts: SplitCounts,
    how: str,
) -> DataFrame:
    salt_values = explode(sequence(lit(0), col("_pieces") - 1))
    replicated = (
        _with_split_counts(dimension, key, split_counts)
        .withColumn(_SALT_COLUMN, salt_values)
        .drop("_pieces")
    )
    return salted.join(replicated, [key, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def _with_split_counts(df: DataFrame, key: str, split_counts: SplitCounts) -> DataFrame:
    hot_keys_df = create_literal_df(
        df.sparkSession,
        split_counts.items(),
        f"{key} {dict(df.dtypes)[key]}, _pieces int",
    )
    return join_null_safe(df, broadcast(hot_keys_df), [key], "left").fillna(
        1, ["_pieces"]
    )
