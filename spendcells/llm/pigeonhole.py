"""Find all pairs of 64-bit codes within a Hamming distance, using the generalised pigeonhole principle.

Split the bits into m partitions and assign them thresholds of at least -1 that sum to distance - m + 1.
For any such thresholds, two codes within the distance are within the threshold in at least one
partition. Each code can therefore choose the thresholds that minimise its estimated candidate count,
and skip (-1) a partition where its value is frequent. See Qin et al., "GPH: Similarity Search in
Hamming Space", 2018.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    col,
    explode,
    flatten,
    from_json,
    lit,
    posexplode,
    xxhash64,
)

from spendcells.llm.tiles import TILE_COLUMNS, assign_tiles
from spendcells.llm.workers import ship_package
from spendcells.sources.scratch import Materializer

CODE_BITS = 64
# Candidate counts are estimated from exact histograms over partition segments of at most this many bits.
HISTOGRAM_BITS = 11
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 50.0
TILE_ROWS = 2_000

# Indices of a subset of the bits in a code.
BitPositions = tuple[int, ...]


def find_hamming_pairs(
    codes: DataFrame,
    max_distance: int,
    store: Materializer,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return every pair of codes ``node`` > ``other`` that differ in at most ``max_distance`` bits.

    ``codes`` must be materialized and hold distinct codes in ``node``. A pair is emitted once for each
    bit partition that matches it. ``num_partitions`` defaults to the cheapest choice for the number of
    codes. The partition count and cost estimates affect performance, but never which pairs are found.
    """
    ship_package(codes.sparkSession)
    num_codes = codes.count()
    cooccurrence = _sum_over_codes(
        codes, lambda bits: (bits.T @ bits).ravel(), CODE_BITS * CODE_BITS
    ).reshape(CODE_BITS, CODE_BITS)
    groups = group_correlated_bits(
        cooccurrence,
        num_codes,
        num_partitions or choose_partition_count(num_codes, max_distance),
    )
    segments = [segment for group in groups for segment in _split_bit_group(group)]
    bin_counts = _sum_over_codes(
        codes, lambda bits: _histograms(bits, segments), len(segments) << HISTOGRAM_BITS
    )
    estimator = ProbeCostEstimator(
        groups,
        dict(zip(segments, bin_counts.reshape(len(segments), -1))),
        num_codes,
        max_distance,
    )

    @arrow_udf("array<int>")
    def choose_thresholds(nodes: pa.Array) -> pa.Array:
        thresholds = allocate_thresholds(
            estimator.costs(_bit_matrix(nodes)), max_distance
        )
        return pa.array(thresholds.tolist(), pa.list_(pa.int32()))

    with_thresholds = store(
        codes.select("node", choose_thresholds("node").alias("thresholds"))
    )
    masks = array(*[lit(_bit_mask(group)).cast("long") for group in groups])
    entries = with_thresholds.select(
        "node", "thresholds", posexplode(masks).alias("partition", "mask")
    )
    masked_code = col("node").bitwiseAND(col("mask"))
    index = entries.select("node", xxhash64("partition", masked_code).alias("bucket"))
    with_flips = entries.withColumn(
        "flip",
        explode(_flip_masks(col("thresholds")[col("partition")], groups, max_distance)),
    )
    probes = with_flips.select(
        "node",
        xxhash64("partition", masked_code.bitwiseXOR(col("flip"))).alias("bucket"),
    )

    probes, index = assign_tiles(probes, index, "node", TILE_ROWS, store)
    candidates = probes.join(
        index.withColumnRenamed("node", "other"), list(TILE_COLUMNS)
    )
    node, other = col("node"), col("other")
    return candidates.where(
        (node > other) & (bit_count(node.bitwiseXOR(other)) <= max_distance)
    ).select(node, other)


def choose_partition_count(num_codes: int, max_distance: int) -> int:
    """Return the partition count with the lowest estimated cost, assuming uniformly distributed codes.

    Many narrow partitions need fewer probes, while a few wide ones produce fewer candidates.
    """

    def estimate_cost(num_partitions: int) -> float:
        width = CODE_BITS // num_partitions
        budgets = [
            (max_distance + 1 + partition) // num_partitions
            for partition in range(num_partitions)
        ]
        num_probes = sum(
            comb(width, num_flips) for budget in budgets for num_flips in range(budget)
        )
        return (
            num_probes * (PROBE_COST + num_codes / 2**width)
            + num_partitions * PROBE_COST
        )

    return min(range(1, min(max_distance + 1, CODE_BITS) + 1), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, num_codes: int, num_partitions: int
) -> list[BitPositions]:
    """Group correlated bits into partitions of near-equal width, given how often each pair of bits is set together.

    This concentrates the skew in a few partitions, which codes can skip, and keeps the others selective.
    """
    joint_probs = cooccurrence / max(num_codes, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_correlation = np.abs(covariance / np.outer(stddev, stddev))
    unassigned, groups = list(range(CODE_BITS)), []
    for partition in range(num_partitions):
        group: list[int] = []
        for _ in range((CODE_BITS + partition) // num_partitions):
            affinity = abs_correlation[np.ix_(unassigned, group or unassigned)].sum(
                axis=1
            )
            group.append(unassigned.pop(int(affinity.argmax())))
        groups.append(tuple(group))
    return groups


@dataclass(frozen=True)
class ProbeCostEstimator:
    """Estimates probing cost, assuming the segments of a partition are independent."""

    groups: list[BitPositions]
    histograms: dict[BitPositions, np.ndarray]
    count: int
    distance: int

    def costs(self, bits: np.ndarray) -> np.ndarray:
        """Return ``costs[code, partition, threshold + 1]``: verification plus probe cost, in units of one candidate."""
        num_distances = max_partition_threshold(len(self.groups), self.distance) + 1
        costs = np.zeros((len(bits), len(self.groups), num_distances + 1))
        for partition, group in enumerate(self.groups):
            candidate_counts = np.zeros((num_distances, len(bits)))
            candidate_counts[0] = self.count
            for segment in _split_bit_group(group):
                fractions = self._shares_by_distance(segment, num_distances)[
                    :, _bits_to_ints(bits, segment)
                ]
                candidate_counts = np.array(
                    [
                        (candidate_counts[: d + 1] * fractions[d::-1]).sum(axis=0)
                        for d in range(num_distances)
                    ]
                )
            probe_counts = np.array(
                [comb(len(group), num_flips) for num_flips in range(num_distances)]
            )
            costs[:, partition, 1:] = np.cumsum(
                candidate_counts.T + PROBE_COST * probe_counts, axis=1
            )
        return costs

    def _shares_by_distance(
        self, segment: BitPositions, num_distances: int
    ) -> np.ndarray:
        """Return ``fractions[d, value]``: the fraction of codes whose segment differs from the value in exactly d bits."""
        values = np.arange(1 << len(segment))
        fractions = np.zeros((num_distances, len(values)))
        fractions[0] = self.histograms[segment][values] / max(self.count, 1)
        for bit in range(len(segment)):
            fractions[1:] += fractions[:-1, values ^ (1 << bit)]
        return fractions


def max_partition_threshold(num_partitions: int, max_distance: int) -> int:
    """Return the largest allowed threshold, capped at two above an even split because the probe count grows steeply."""
    return min(max_distance // num_partitions + 2, max_distance)


def allocate_thresholds(costs: np.ndarray, max_distance: int) -> np.ndarray:
    """Find the minimum-cost thresholds for each code by dynamic programming over the partitions.

    ``costs[code, partition, units]`` is the cost of the threshold ``units - 1``. Each code's units
    must sum to ``max_distance + 1``.
    """
    num_codes, num_partitions, num_options = costs.shape
    min_costs = np.full((num_codes, max_distance + 2), np.inf)
    min_costs[:, 0] = 0
    backpointers = []
    for partition in range(num_partitions):
        totals = np.full((num_options, *min_costs.shape), np.inf)
        for units in range(num_options):
            totals[units, :, units:] = (
                min_costs[:, : max_distance + 2 - units]
                + costs[:, partition, units, None]
            )
        min_costs = totals.min(axis=0)
        backpointers.append(totals.argmin(axis=0))
    allocation = np.zeros((num_codes, num_partitions), int)
    remaining = np.full(num_codes, max_distance + 1)
    for partition in reversed(range(num_partitions)):
        allocation[:, partition] = backpointers[partition][
            np.arange(num_codes), remaining
        ]
        remaining -= allocation[:, partition]
    return allocation - 1


def _flip_masks(
    threshold: Column, groups: list[BitPositions], max_distance: int
) -> Column:
    """Return all XOR masks that flip at most ``threshold`` bits of the row's partition."""
    flip_counts = range(max_partition_threshold(len(groups), max_distance) + 1)
    masks = [
        [
            [_bit_mask(bits) for bits in combinations(group, num_flips)]
            for num_flips in flip_counts
        ]
        for group in groups
    ]
    lookup_table = from_json(lit(str(masks)), "array<array<array<long>>>")
    return flatten(F.slice(lookup_table[col("partition")], 1, threshold + 1))


def _bit_mask(bits: Sequence[int]) -> int:
    """Return the signed 64-bit integer with only the given bits set."""
    return sum(-(1 << bit) if bit == CODE_BITS - 1 else 1 << bit for bit in bits)


def _bit_matrix(codes: pa.Array) -> np.ndarray:
    return ((codes.to_numpy()[:, None] >> np.arange(CODE_BITS)) & 1).astype(float)


def _split_bit_group(group: BitPositions) -> list[BitPositions]:
    return [
        group[start : start + HISTOGRAM_BITS]
        for start in range(0, len(group), HISTOGRAM_BITS)
    ]


def _bits_to_ints(bits: np.ndarray, segment: BitPositions) -> np.ndarray:
    return (bits[:, segment] @ 2.0 ** np.arange(len(segment))).astype(int)


def _histograms(bits: np.ndarray, segments: list[BitPositions]) -> np.ndarray:
    return np.concatenate(
        [
            np.bincount(_bits_to_ints(bits, segment), minlength=1 << HISTOGRAM_BITS)
            for segment in segments
        ]
    )


def _sum_over_codes(
    codes: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum ``count_fn``, which maps a bit matrix to ``size`` counts, over all codes."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            (count_fn(_bit_matrix(batch["node"])) for batch in batches), np.zeros(size)
        )
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "total": total[nonzero_indices]}
        )

    sums = (
        codes.select("node")
        .mapInArrow(compute_partial_sums, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    total = np.zeros(size)
    for index, value in sums.collect():
        total[index] = value
    return total
