"""Partition sizing helpers that keep each task small enough to sort or aggregate in memory, at any table size.

Spark sizes tasks by compressed bytes. Narrow rows take over ten times that in memory, and each
subsequent window or aggregation in the same stage adds more.
"""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from spendcells.operators.joins import fits_broadcast

# About a million transactions.
SCAN_PARTITION_BYTES = 16 << 20

_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

_lock = Lock()
_active_contexts: Counter[SparkSession] = Counter()
_original_partition_sizes: dict[SparkSession, dict[str, str]] = {}


def estimate_num_partitions(df: DataFrame, rows_per_task: int) -> int | None:
    """Return the number of partitions ``df`` needs, or None if the default parallelism is enough.

    Triggers a count unless ``df`` is small enough to broadcast.
    """
    num_partitions = 0 if fits_broadcast(df) else ceil(df.count() / rows_per_task)
    return (
        num_partitions
        if num_partitions > df.sparkSession.sparkContext.defaultParallelism
        else None
    )


def spread(df: DataFrame, num_partitions: int | None, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys``. AQE does not coalesce partitions when ``num_partitions`` is set."""
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Cap file scans at ``SCAN_PARTITION_BYTES`` per task for jobs and streams started in this context.

    The same cap applies to coalesced shuffle partitions. The settings are session-wide, so when
    contexts overlap across threads, they are restored only after the last one exits. Settings that
    are already lower are left unchanged.
    """
    with _lock:
        if not _active_contexts[spark]:
            current_sizes = {key: spark.conf.get(key) for key in _PARTITION_SIZE_KEYS}
            _original_partition_sizes[spark] = {
                key: size
                for key, size in current_sizes.items()
                if _parse_byte_size(size) > SCAN_PARTITION_BYTES
            }
            for key in _original_partition_sizes[spark]:
                spark.conf.set(key, SCAN_PARTITION_BYTES)
        _active_contexts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_contexts[spark] -= 1
            if not _active_contexts[spark]:
                del _active_contexts[spark]
                for key, size in _original_partition_sizes.pop(spark).items():
                    spark.conf.set(key, size)


def _parse_byte_size(size: str) -> int:
    normalized = size.strip().lower().removesuffix("b")
    return (
        int(normalized)
        if normalized.isdigit()
        else int(normalized[:-1]) << 10 * ("kmgtp".index(normalized[-1]) + 1)
    )
