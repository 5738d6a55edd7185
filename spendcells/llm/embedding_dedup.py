"""Group near-duplicate embeddings by linking pairs whose cosine similarity meets a threshold.

Identical vectors are deduplicated first. Each distinct vector is quantized relative to its k-means cell
and probes that cell and nearby ones. Within a cell, the binary codes give an upper confidence bound on
the similarity of every query and indexed vector. Only pairs whose bound reaches the threshold are
rescored exactly. Each task emits per-vector link counts and a spanning forest, never the pairs themselves.
"""

from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
)

from spendcells.llm.binary_codes import Codes, random_rotation
from spendcells.llm.components import to_star_edges, with_connected_components
from spendcells.llm.sampling import bounded_sample
from spendcells.llm.tiles import TILE_COLUMNS, assign_tiles
from spendcells.llm.vectors import (
    true_column_indices,
    normalize_rows,
    to_unit_vectors,
    valid_vector_or_null,
    vector_digest,
)
from spendcells.llm.voronoi import Cells, blocks
from spendcells.llm.workers import ship_package
from spendcells.operators.joins import join_skewed
from spendcells.sources.scratch import Materializer, materialize, scratch

# Minimum number of sampled vectors per fitted centroid.
SAMPLES_PER_CELL = 8
# Allows for rounding error in the bounds, which are computed in float32.
_TOLERANCE = 1e-4
_INDEX_ENTRY_SCHEMA = "struct<home: int, visits: array<int>, signs: binary, scale: double, error: double, shift: double>"


@dataclass(frozen=True)
class EmbeddingDedupConfig:
    """Settings for embedding deduplication. Vectors are linked at a cosine similarity of at least ``threshold``.

    A link is missed only if its similarity is underestimated by ``code_deviations`` standard errors, or the
    pair extends ``border_deviations`` across a cell boundary. Cells of about ``cell_rows`` vectors are fitted
    on a sample of at most ``sample_rows``. Every vector is indexed, and larger cells are split into tiles.
    """

    threshold: float = 0.95
    code_deviations: float = 4.5
    border_deviations: float = 5.0
    cell_rows: int = 2_048
    sample_rows: int = 32_768
    seed: int = 0

    def __post_init__(self) -> None:
        if not -1 <= self.threshold <= 1:
            raise ValueError("threshold must be a cosine")


def embedding_groups(
    embeddings_df: DataFrame, config: EmbeddingDedupConfig = EmbeddingDedupConfig()
) -> DataFrame:
    """Assign each row of ``embeddings_df`` (``vec_id``, ``embedding``) to a near-duplicate group.

    Returns ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id`` (the
    smallest ID in the group) and ``kept`` (whether that is the row's own ID). Cosine similarity is
    computed in double precision, and pairs below the threshold are never linked.

    Null vectors, zero vectors and vectors with a null or non-finite element are never linked. Short
    vectors are zero-padded. Duplicate rows are linked to each other. Rows that share an ID are linked
    only through their vectors. A row with a null ID is never kept, and ``component_id`` is null only if
    every ID in the group is null. Other columns are ignored. Empty input produces empty output.
    """
    ship_package(embeddings_df.sparkSession)
    vectors_df = embeddings_df.select("vec_id", valid_vector_or_null().alias("vector"))
    vectors_df = vectors_df.withColumn(
        "digest", when(col("vector").isNotNull(), vector_digest())
    )
    with scratch(embeddings_df.sparkSession) as materializer:
        distinct_df = (
            vectors_df.groupBy("digest")
            .agg(
                first("vector").alias("vector"),
                count("*").alias("copies"),
                F.min("vec_id").alias("first_id"),
            )
            .dropna(subset="vector")
        )
        nodes_df = materializer(
            distinct_df.withColumn("node", monotonically_increasing_id())
        )
        matches_df = materializer(_compare_within_tiles(nodes_df, config, materializer))
        degrees_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
        components_df = with_connected_components(
            nodes_df.drop("vector"),
            matches_df.where(col("node") != col("other")),
            materializer,
        )
        n_links = coalesce("links", lit(0)) + col("copies") - 1
        groups_df = materializer(
            components_df.join(degrees_df, "node", "left").select(
                "digest", n_links.alias("n_links"), "component_id"
            )
        )
        component_id = coalesce("component_id", "vec_id")
        return materialize(
            join_skewed(vectors_df.drop("vector"), groups_df, "digest", "left").select(
                "vec_id",
                coalesce("n_links", lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                coalesce(component_id == col("vec_id"), lit(False)).alias("kept"),
            )
        )


def _compare_within_tiles(
    nodes_df: DataFrame, config: EmbeddingDedupConfig, materializer: Materializer
) -> DataFrame:
    """For each tile and linked ``node``, return its linked row count (``links``) and smallest reachable node (``other``)."""
    node_count, dimension = nodes_df.agg(
        count("*"), coalesce(F.max(size("vector")), lit(1))
    ).first()
    sample = normalize_rows(
        bounded_sample(
            nodes_df, "vector", xxhash64("digest"), config.sample_rows, dimension
        )
    )
    cell_count = min(
        ceil(node_count / config.cell_rows), len(sample) // SAMPLES_PER_CELL
    )
    cells = Cells.fit(
        sample, cell_count, sqrt(2 - 2 * config.threshold), config.border_deviations
    )
    broadcast_index = nodes_df.sparkSession.sparkContext.broadcast(
        _QuantizedIndex(config, cells, random_rotation(dimension, config.seed))
    )

    @arrow_udf(_INDEX_ENTRY_SCHEMA)
    def encode(vectors: pa.Array) -> pa.Array:
        return broadcast_index.value.encode(vectors)

    def compare_tile(queries: pa.Table, indexed: pa.Table) -> pa.Table:
        return broadcast_index.value.link(queries, indexed)

    indexed_df = materializer(
        nodes_df.withColumn("code", encode("vector")).select(
            "node", "copies", "vector", "code.*"
        )
    )
    queries_df = indexed_df.select(
        "node", "copies", "vector", "home", explode("visits").alias("bucket")
    )
    left_df, right_df = assign_tiles(
        queries_df,
        indexed_df.withColumnRenamed("home", "bucket"),
        "node",
        config.cell_rows,
        materializer,
    )
    return (
        left_df.groupBy(*TILE_COLUMNS)
        .cogroup(right_df.groupBy(*TILE_COLUMNS))
        .applyInArrow(compare_tile, "node long, other long, links long")
    )


@dataclass(frozen=True)
class _QuantizedIndex:
    """Broadcast state for encoding and comparing vectors. Its size is bounded by the sample size."""

    linking: EmbeddingDedupConfig
    cells: Cells
    rotation: np.ndarray

    def encode(self, vectors: pa.Array) -> pa.Array:
        chunks = []
        for unit_vectors in blocks(to_unit_vectors(vectors, len(self.rotation))):
            assigned_cells, probe_mask = self.cells.route(unit_vectors)
            signs, *factors = Codes.encode(
                unit_vectors, self.cells.centres[assigned_cells], self.rotation
            )
            columns = [
                assigned_cells.astype(np.int32),
                true_column_indices(probe_mask),
                [row.tobytes() for row in signs],
                *factors,
            ]
            chunks.append(
                pa.StructArray.from_arrays(columns, ["home", "visits", *Codes._fields])
            )
        return pa.concat_arrays(chunks)

    def link(self, queries: pa.Table, indexed: pa.Table) -> pa.Table:
        rows, columns = self._linked_pairs(queries, indexed)
        endpoints = (
            queries["node"].to_numpy()[rows],
            indexed["node"].to_numpy()[columns],
        )
        query_link_counts = np.bincount(
            rows, indexed["copies"].to_numpy()[columns], len(queries)
        )
        indexed_link_counts = np.bincount(
            columns, queries["copies"].to_numpy()[rows], len(indexed)
        )
        link_counts = np.concatenate([query_link_counts, indexed_link_counts]).astype(
            np.int64
        )
        linked_nodes = np.concatenate(
            [queries["node"].to_numpy(), indexed["node"].to_numpy()]
        )[link_counts > 0]
        root_by_node = dict(zip(*to_star_edges(*endpoints)))
        roots = np.array(
            [root_by_node.get(node, node) for node in linked_nodes], np.int64
        )
        return pa.table(
            {
                "node": linked_nodes,
                "other": roots,
                "links": link_counts[link_counts > 0],
            }
        )

    def _linked_pairs(
        self, queries: pa.Table, indexed: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        if not len(queries) or not len(indexed):
            return np.zeros(0, int), np.zeros(0, int)
        cell = indexed["bucket"][0].as_py()
        signs = np.frombuffer(b"".join(indexed["signs"].to_pylist()), np.uint8).reshape(
            len(indexed), -1
        )
        codes = Codes(signs, *[indexed[name].to_numpy() for name in Codes._fields[1:]])
        query_vectors = to_unit_vectors(queries["vector"], len(self.rotation))
        bounds = codes.upper_bounds(
            query_vectors,
            self.cells.centres[cell],
            self.rotation,
            self.linking.code_deviations,
        )
        candidate_mask = (
            bounds >= self.linking.threshold - _TOLERANCE
        ) & _unique_pair_mask(queries, indexed)

        rows = np.flatnonzero(candidate_mask.any(axis=1))
        columns = np.flatnonzero(candidate_mask.any(axis=0))
        similarities = (
            query_vectors[rows]
            @ to_unit_vectors(indexed["vector"].take(columns), len(self.rotation)).T
        )
        match_rows, match_columns = (
            candidate_mask[np.ix_(rows, columns)]
            & (similarities >= self.linking.threshold)
        ).nonzero()
        return rows[match_rows], columns[match_columns]


def _unique_pair_mask(queries: pa.Table, indexed: pa.Table) -> np.ndarray:
    """Deduplicate pairs that probe each other's cells, keeping the occurrence where the query is the smaller node."""
    query_cells, query_cell_indices = np.unique(
        queries["home"].to_numpy(), return_inverse=True
    )
    probes = indexed["visits"].combine_chunks()
    probed_cells = probes.flatten().to_numpy()
    probing_rows = pc.list_parent_indices(probes).to_numpy()
    is_query_cell = np.isin(probed_cells, query_cells)
    has_reverse_probe = np.zeros((len(query_cells), len(indexed)), bool)
    has_reverse_probe[
        query_cells.searchsorted(probed_cells[is_query_cell]),
        probing_rows[is_query_cell],
    ] = True
    return ~has_reverse_probe[query_cell_indices] | (
        queries["node"].to_numpy()[:, None] < indexed["node"].to_numpy()
    )
