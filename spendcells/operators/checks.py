"""Data quality metrics, and checks that fail a job when a metric has an unexpected value."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from spendcells.functions.numbers import null_to_zero


class CheckFailed(RuntimeError):
    """Raised when one or more checks fail. ``failures`` maps each failed check's name to what was observed."""

    def __init__(self, subject: str, failures: Mapping[str, str]):
        super().__init__(
            f"{subject}: "
            + "; ".join(f"{name} {detail}" for name, detail in failures.items())
        )
        self.failures = dict(failures)


class DrillStop(RuntimeError):
    """An injected failure, raised mid-job to test recovery."""


def measure(df: DataFrame, **aggregates: Column) -> dict[str, Any]:
    """Compute the named aggregates over the whole DataFrame in a single pass."""
    return (
        df.agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .first()
        .asDict()
    )


def require_equal(
    subject: str, observed: Mapping[str, Any], expected: Mapping[str, Any]
) -> None:
    """Raise ``CheckFailed`` if any expected metric differs from its observed value, listing every mismatch."""
    failures = {
        name: f"is {observed.get(name)}, expected {value}"
        for name, value in expected.items()
        if observed.get(name) != value
    }
    if failures:
        raise CheckFailed(subject, failures)


def require_zero(subject: str, **observed: int) -> None:
    """Raise ``CheckFailed`` if any count is nonzero, listing each one."""
    require_equal(subject, observed, dict.fromkeys(observed, 0))


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their row ``count``. Null is treated as a key value."""
    return df.groupBy(*keys).count().where(col("count") > 1)


def key_totals(
    df: DataFrame, keys: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Return one row of key uniqueness metrics: ``rows``, ``distinct_keys``, ``repeated_keys`` and ``extra_rows``.

    ``extra_aggregates`` are computed over the distinct keys.
    """
    rows_per_key = col("count")
    return (
        df.groupBy(*keys)
        .count()
        .agg(
            null_to_zero(F.sum(rows_per_key)).alias("rows"),
            count("*").alias("distinct_keys"),
            count_if(rows_per_key > 1).alias("repeated_keys"),
            null_to_zero(F.sum(rows_per_key - 1)).alias("extra_rows"),
            *extra_aggregates,
        )
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], name_col: str, value_col: str
) -> DataFrame:
    """Return the ``count`` of every value in each column, including null, in a single pass."""
    return (
        df.unpivot([], list(columns), name_col, value_col)
        .groupBy(name_col, value_col)
        .count()
    )
