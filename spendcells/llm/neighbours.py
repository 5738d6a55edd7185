"""Approximate nearest neighbour search by cosine similarity, using a kd-tree over Gaussian random projections.

With m projections, a pair's squared projected distance is its squared true distance times a
chi-square variable with m degrees of freedom. A query verifies points in order of their leaves'
projected distance. It stops once the ratio of that distance to its k-th best true distance (both
squared) exceeds the chi-square quantile for ``confidence``: any closer point would have been found
by then with that probability. See Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries", 2014.

The upper levels of the tree partition the points into cells, and each task builds the lower levels
locally. A query searches its own cell first, and is then routed only to the cells that the stopping
test cannot prune.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import count
from math import ceil, exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    asc,
    coalesce,
    col,
    desc,
    explode,
    lit,
    size,
    xxhash64,
)

from spendcells.llm.kdtree import KdTree
from spendcells.llm.sampling import bounded_sample
from spendcells.llm.tiles import TILE_COLUMNS, assign_tiles
from spendcells.llm.vectors import (
    true_column_indices,
    normalize_rows,
    to_unit_vectors,
    valid_vector_or_null,
    vector_digest,
)
from spendcells.llm.workers import ship_package
from spendcells.operators.dedupe import first_per_key
from spendcells.operators.ranking import top_n_per_group
from spendcells.sources.scratch import materialize, scratch

# Much larger than the rounding error of a cosine similarity, so that no tie is missed.
_TOLERANCE = 1e-9
# Number of queries compared against all cells at a time.
_ROUTING_BATCH_SIZE = 256
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchConfig:
    """Settings for nearest neighbour search.

    Each of a query's ``k`` true neighbours is found with probability at least ``confidence``.

    A task holds about ``cell_rows`` points and as many queries. The upper levels of the tree are
    fitted on at most ``sample_rows`` points. This only affects performance, as every point is indexed.
    """

    k: int = 5
    projections: int = 8
    confidence: float = 0.99
    cell_rows: int = 4_096
    leaf_rows: int = 128
    sample_rows: int = 32_768
    seed: int = 0

    def __post_init__(self) -> None:
        if self.k < 1 or self.projections < 1 or not 0 < self.confidence < 1:
            raise ValueError(
                "k and projections must be at least 1, and confidence between 0 and 1"
            )

    def reach(self, kth_score: np.ndarray) -> np.ndarray:
        """Return the search radius as a squared projected distance, given the k-th best cosine similarity so far."""
        return self._quantile * (2 - 2 * kth_score + _TOLERANCE)

    @cached_property
    def _quantile(self) -> float:
        return chi_square_quantile(self.confidence, self.projections)


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile by bisection on the series expansion of the lower incomplete gamma function."""

    def cdf(x: float) -> float:
        total = 0.0
        for shape in count(degrees_of_freedom / 2):
            term = exp(shape * log(x / 2) - x / 2 - lgamma(shape + 1))
            total += term
            if shape > x and term < 1e-17:
                return total

    low, high = 0.0, 10.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find the approximate ``k`` nearest candidates for each query, excluding any with the query's own id.

    Both DataFrames have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score``, the exact cosine similarity in double precision. Ties are broken by the
    smaller id. If there are fewer than ``k`` candidates, all are returned.

    Rows are dropped if the id is null, or the vector is null, zero, or has a null or non-finite
    component. Rows are deduplicated by id, keeping the smallest vector. Short vectors are
    zero-padded. Other columns are ignored. If either input is empty, so is the result.
    """
    spark = candidates.sparkSession
    ship_package(spark)
    with scratch(spark) as store:
        # Duplicate vectors tie, so only the k + 1 smallest ids of each vector can appear in a result.
        hashed = _prepare_vectors(candidates).withColumn("digest", vector_digest())
        points = store(
            top_n_per_group(
                hashed, ["digest"], [col("id")], config.k + 1, "copy"
            ).select("id", "vector")
        )
        query_vectors = store(_prepare_vectors(queries))
        dimension = (
            points.unionAll(query_vectors).agg(F.max(size("vector"))).first()[0] or 1
        )
        index = _SearchIndex(
            config,
            np.random.default_rng(config.seed).standard_normal(
                (dimension, config.projections)
            ),
        )
        sample = normalize_rows(
            bounded_sample(
                points, "vector", xxhash64("id"), config.sample_rows, dimension
            )
        )
        cell_tree = KdTree.fit(
            sample @ index.projection,
            min(ceil(points.count() / config.cell_rows), len(sample) // 4),
        )

        @arrow_udf("int")
        def assign_cell(vectors: pa.Array) -> pa.Array:
            return pa.array(cell_tree.leaf_of(index.project(vectors)[1]), pa.int32())

        @arrow_udf("array<int>")
        def find_probe_cells(vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
            projected = index.project(vectors)[1]
            radii = config.reach(min_scores.to_numpy())[:, None]
            batches = [
                slice(start, start + _ROUTING_BATCH_SIZE)
                for start in range(0, len(vectors), _ROUTING_BATCH_SIZE)
            ]
            return pa.concat_arrays(
                [
                    true_column_indices(cell_tree.gaps(projected[rows]) <= radii[rows])
                    for rows in batches
                ]
            )

        def search_tile(query_table: pa.Table, point_table: pa.Table) -> pa.Table:
            return index.search_tile(query_table, point_table)

        indexed_points = store(points.withColumn("bucket", assign_cell("vector")))

        def search_cells(bucketed_queries: DataFrame) -> DataFrame:
            left, right = assign_tiles(
                bucketed_queries, indexed_points, "id", config.cell_rows, store
            )
            return (
                left.groupBy(*TILE_COLUMNS)
                .cogroup(right.groupBy(*TILE_COLUMNS))
                .applyInArrow(search_tile, _MATCH_SCHEMA)
            )

        local_queries = store(
            query_vectors.withColumns(
                {"bucket": assign_cell("vector"), "floor": lit(-np.inf)}
            )
        )
        local_matches = store(_select_top_k(search_cells(local_queries), config.k))
        kth_scores = local_matches.where(col("rank") == config.k).select(
            col("query_id").alias("id"), "score"
        )
        with_min_scores = local_queries.join(kth_scores, "id", "left").withColumn(
            "floor", coalesce("score", "floor")
        )
        routed = store(
            with_min_scores.withColumn(
                "cells",
                array_remove(find_probe_cells("vector", "floor"), col("bucket")),
            )
        )
        cross_cell_matches = search_cells(
            routed.select("id", "vector", "floor", explode("cells").alias("bucket"))
        )
        return materialize(
            _select_top_k(
                cross_cell_matches.unionByName(local_matches.drop("rank")), config.k
            )
        )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.select(
        col("vec_id").cast("long").alias("id"), valid_vector_or_null().alias("vector")
    ).dropna()
    return first_per_key(valid_df, ["id"], ["vector"])


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    ranked = top_n_per_group(
        matches, ["query_id"], [desc("score"), asc("vec_id")], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class _SearchIndex:
    """The config and projection matrix a task needs to search a block of points for a block of queries."""

    search: SearchConfig
    projection: np.ndarray

    def project(
        self, vectors: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        unit_vectors = to_unit_vectors(vectors, len(self.projection))
        return unit_vectors, unit_vectors @ self.projection

    def search_tile(self, query_table: pa.Table, point_table: pa.Table) -> pa.Table:
        queries, projected_queries = self.project(query_table["vector"])
        points, projected_points = self.project(point_table["vector"])
        point_ids = point_table["id"].to_numpy()
        top_k = _TopK(
            query_table["id"].to_numpy(),
            queries,
            query_table["floor"].to_numpy(),
            self.search.k,
        )
        if not len(queries) or not len(points):
            return top_k.table()

        tree = KdTree.fit(projected_points, len(points) // self.search.leaf_rows)
        point_leaves = tree.leaf_of(projected_points)
        leaf_members = [
            np.flatnonzero(point_leaves == leaf) for leaf in range(len(tree.lows))
        ]
        leaf_distances = tree.gaps(projected_queries)
        active = np.arange(len(queries))
        for next_leaf in leaf_distances.argsort(axis=1).T:
            active = active[
                leaf_distances[active, next_leaf[active]]
                <= self.search.reach(top_k.floors[active])
            ]
            for leaf in np.unique(next_leaf[active]):
                top_k.verify(
                    active[next_leaf[active] == leaf],
                    point_ids[leaf_members[leaf]],
                    points[leaf_members[leaf]],
                )
        return top_k.table()


class _TopK:
    """Tracks each query's current top k points and the minimum score a new candidate must reach."""

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> None:
        self.query_ids = query_ids
        self.queries = queries
        self.floors = min_scores.copy()
        self.k = k
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)

    def verify(
        self, query_indices: np.ndarray, point_ids: np.ndarray, points: np.ndarray
    ) -> None:
        is_candidate = (
            self.queries[query_indices] @ points.T
            >= self.floors[query_indices, None] - _TOLERANCE
        )
        is_candidate &= self.query_ids[query_indices, None] != point_ids
        has_candidate = is_candidate.any(axis=1)
        if not has_candidate.any():
            return
        query_indices = query_indices[has_candidate]
        is_candidate = is_candidate[has_candidate]
        # Rounding in a matrix product can depend on position. Sum each pair separately so duplicates tie exactly.
        cosines = np.where(
            is_candidate,
            np.einsum("qd,pd->qp", self.queries[query_indices], points),
            -np.inf,
        )
        scores = np.hstack([self.scores[query_indices], cosines])
        ids = np.hstack(
            [self.ids[query_indices], np.broadcast_to(point_ids, is_candidate.shape)]
        )
        order = np.lexsort((ids, -scores))[:, : self.k]
        self.scores[query_indices] = np.take_along_axis(scores, order, axis=1)
        self.ids[query_indices] = np.take_along_axis(ids, order, axis=1)
        self.floors[query_indices] = np.maximum(
            self.floors[query_indices], self.scores[query_indices, -1]
        )

    def table(self) -> pa.Table:
        is_match = np.isfinite(self.scores)
        columns = [
            self.query_ids[is_match.nonzero()[0]],
            self.ids[is_match],
            self.scores[is_match],
        ]
        return pa.table(columns, names=["query_id", "vec_id", "score"])
