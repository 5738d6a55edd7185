"""Distributed connected components for graphs of any size.

Every edge points from a node to a smaller one. Each iteration contracts edges locally within bounded
buckets, then applies pointer jumping to redirect each edge to its target's target. The algorithm
converges when the graph is a star forest.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    least,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from spendcells.llm.workers import ship_package
from spendcells.operators.joins import join_skewed
from spendcells.sources.scratch import Materializer

EDGES_PER_BUCKET = 1_000_000

_EDGE_SCHEMA = "node long, other long"


def to_star_edges(
    src_nodes: np.ndarray, dst_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a spanning star forest in which each non-root node points to its component's smallest node."""
    node_ids, endpoints = np.unique(
        np.concatenate([src_nodes, dst_nodes]), return_inverse=True
    )
    src, dst = endpoints.reshape(2, -1)
    root = np.arange(len(node_ids))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    is_leaf = root != np.arange(len(node_ids))
    return node_ids[is_leaf], node_ids[root[is_leaf]]


def with_connected_components(
    nodes_df: DataFrame,
    links: DataFrame,
    materializer: Materializer,
    edges_per_bucket: int = EDGES_PER_BUCKET,
) -> DataFrame:
    """Add ``root`` (the component's smallest ``node``) and ``component_id`` (its smallest ``first_id``).

    ``nodes_df`` must be materialized and have one row per ``node``. ``links`` is an edge list with
    columns ``node`` and ``other``. Edges may point in either direction and may be duplicated.
    """
    roots_df = _find_roots(links, materializer, edges_per_bucket)
    rooted_df = nodes_df.join(roots_df, "node", "left").select(
        *nodes_df.columns, coalesce("other", "node").alias("root")
    )
    # Roots have no outgoing edge, so most nodes are excluded from this aggregation.
    min_member_df = (
        roots_df.join(nodes_df, "node")
        .groupBy(col("other").alias("node"))
        .agg(F.min("first_id").alias("_member"))
    )
    min_id = least("first_id", "_member").alias("_smallest")
    labels_df = materializer(
        min_member_df.join(nodes_df, "node").select(col("node").alias("root"), min_id)
    )
    labeled_df = join_skewed(rooted_df, labels_df, "root", "left")
    return labeled_df.select(
        *nodes_df.columns,
        "root",
        coalesce("_smallest", "first_id").alias("component_id"),
    )


def _find_roots(
    links: DataFrame, materializer: Materializer, edges_per_bucket: int
) -> DataFrame:
    """Return one edge from each non-root node to its root, the smallest node in its component."""
    ship_package(links.sparkSession)
    links = materializer(
        links.select("node", "other").mapInArrow(_contract_batches, _EDGE_SCHEMA)
    )
    edge_count = links.count()
    while edge_count:
        bucket = pmod(xxhash64("node"), lit(ceil(edge_count / edges_per_bucket)))
        links = materializer(
            links.withColumn("bucket", bucket)
            .groupBy("bucket")
            .applyInArrow(_contract_edges, _EDGE_SCHEMA)
        )
        if edge_count <= edges_per_bucket or _is_star_forest(links):
            break
        edge_count = links.count()
        next_hop_df = materializer(
            links.groupBy("node")
            .agg(F.min("other").alias("onward"))
            .withColumnRenamed("node", "other")
        )
        links = join_skewed(links, next_hop_df, "other", "left").select(
            "node", coalesce("onward", "other").alias("other")
        )
    return links


def _is_star_forest(links: DataFrame) -> bool:
    endpoints_df = links.select(
        posexplode(array("other", "node")).alias("leaves", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.sum("leaves").alias("leaving"), count("*").alias("touching")
    )
    return degrees_df.where((col("leaving") > 0) & (col("touching") > 1)).isEmpty()


def _contract_edges(links: pa.Table) -> pa.Table:
    return pa.table(
        to_star_edges(links["node"].to_numpy(), links["other"].to_numpy()),
        names=["node", "other"],
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _contract_edges(pa.table(batch)).to_batches()
