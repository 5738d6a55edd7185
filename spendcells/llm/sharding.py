"""Size-balanced sharding that keeps document groups together, using longest-processing-time (LPT) scheduling.

Groups are assigned, largest first, to the least-loaded shard. A single heap over all groups would run
in one task, so scheduling has two levels. The few heavy groups are assigned first. The rest are
hash-partitioned into lanes of bounded size, and each lane's heap is initialised with its share of the
heavy loads. Together, the lanes offset the imbalance left by the heavy groups.
"""

import heapq
from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from spendcells.llm.corpus import (
    restore_columns,
    row_key,
    text_or_empty,
    join_decisions,
)
from spendcells.llm.prefix_sums import with_prefix_sum
from spendcells.llm.workers import ship_package
from spendcells.operators.joins import join_skewed
from spendcells.sources.scratch import materialize, scratch

# A group is heavy if it exceeds 1 / HEAVY_PARTS of the average shard size, which also bounds the number of heavy groups.
HEAVY_PARTS = 256
# Approximate number of groups per shard in each lane, enough for the lane's loads to end up balanced.
LANE_GROUPS_PER_SHARD = 128

_HEAVY_LANE = -1


def assign_least_loaded(
    sizes: Sequence[int], initial_loads: Sequence[float], favoured: int = 0
) -> list[int]:
    """Assign each size, in order, to the least-loaded shard. Ties go to the first shard starting from ``favoured``."""
    heap = [
        (load, (shard - favoured) % len(initial_loads), shard)
        for shard, load in enumerate(initial_loads)
    ]
    heapq.heapify(heap)
    assignments = []
    for size in sizes:
        load, tie_breaker, shard = heap[0]
        heapq.heapreplace(heap, (load + size, tie_breaker, shard))
        assignments.append(shard)
    return assignments


def plan_shards(
    docs: DataFrame, num_shards: int, group_key: Column | str = "text", seed: int = 0
) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``text``) to a shard, co-locating rows with the same ``group_key``.

    Returns ``row_key``, ``doc_id``, ``size`` (the text's UTF-8 length plus one byte for a newline),
    ``text_crc32`` (for validating written shards), ``shard`` and ``slot``. The slot is the row's 0-based
    position in its shard, in a pseudo-random order determined by ``seed``.

    Null text is treated as empty. Rows with a null group key form one group. A group larger than the
    average shard is not split, and the remaining groups are balanced across the other shards. Duplicate
    rows each get a slot. Null ids and extra columns need no special handling. Empty input returns an
    empty DataFrame.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    spark = docs.sparkSession
    ship_package(spark)
    text_bytes = text_or_empty().cast("binary")
    with scratch(spark) as store:
        # A hash collision is harmless: the two groups just end up in the same shard.
        rows = store(
            docs.select(
                row_key(docs),
                xxhash64(group_key).alias("group"),
                xxhash64(lit(seed), "doc_id", "text").alias("draw"),
                (octet_length(text_bytes).cast("long") + 1).alias("size"),
                crc32(text_bytes).alias("text_crc32"),
            )
        )
        groups = store(rows.groupBy("group").agg(F.sum("size").alias("size")))
        assigned = materialize(
            join_skewed(
                rows, store(_assign_groups_to_shards(groups, num_shards)), "group"
            )
        )
    with_slots = with_prefix_sum(assigned, "shard", "draw", "row_key", lit(1), "slot")
    return with_slots.select(
        "row_key", "row_key.doc_id", "size", "text_crc32", "shard", "slot"
    )


def write_shards(docs: DataFrame, plan: DataFrame, path: str) -> None:
    """Write ``docs`` to a new directory as Parquet, partitioned by ``shard`` according to a ``plan_shards`` plan.

    Each file holds consecutive slots. Existing columns named ``shard`` or ``slot`` are replaced.
    """
    assigned = restore_columns(
        join_decisions(docs, plan.select("row_key", "shard", "slot")), "shard", "slot"
    )
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _assign_groups_to_shards(groups: DataFrame, num_shards: int) -> DataFrame:
    num_groups, total_size = groups.agg(
        count("*"), coalesce(F.sum("size"), lit(0))
    ).first()
    num_lanes = max(ceil(num_groups / (LANE_GROUPS_PER_SHARD * num_shards)), 1)
    is_heavy = col("size") > total_size / (HEAVY_PARTS * num_shards)
    heavy_sizes = sorted(
        (row.size for row in groups.where(is_heavy).collect()), reverse=True
    )
    zero_loads = [0.0] * num_shards
    heavy_loads = np.bincount(
        np.array(assign_least_loaded(heavy_sizes, zero_loads), int),
        heavy_sizes,
        num_shards,
    )

    def assign_lane_groups(key: tuple, lane_groups: pa.Table) -> pa.Table:
        lane_id = key[0].as_py()
        lane_groups = lane_groups.sort_by(
            [("size", "descending"), ("group", "ascending")]
        )
        sizes = lane_groups["size"].to_pylist()
        if lane_id == _HEAVY_LANE:
            assignments = assign_least_loaded(sizes, zero_loads)
        else:
            assignments = assign_least_loaded(
                sizes, (heavy_loads / num_lanes).tolist(), favoured=lane_id
            )
        return pa.table(
            {"group": lane_groups["group"], "shard": pa.array(assignments, pa.int32())}
        )

    lane_expr = when(is_heavy, _HEAVY_LANE).otherwise(pmod("group", lit(num_lanes)))
    return (
        groups.withColumn("lane", lane_expr)
        .groupBy("lane")
        .applyInArrow(assign_lane_groups, "group long, shard int")
    )
