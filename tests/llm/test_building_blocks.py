import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, col, create_map, lit, when, xxhash64

from spendcells.llm.components import to_star_edges, with_connected_components
from spendcells.llm.corpus import restore_columns, row_key, join_decisions
from spendcells.llm.prefix_sums import with_prefix_sum
from spendcells.llm.sampling import bounded_sample
from spendcells.llm.tiles import TILE_COLUMNS, assign_tiles
from spendcells.sources.scratch import materialize
from tests.helpers import largest_partition_fraction, get_physical_plan, rows
from tests.llm.helpers import (
    create_documents_df,
    make_edge_case_documents,
    reference_connected_components,
    table,
    with_conflicting_columns,
)


def test_row_key_round_trip_preserves_rows(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_documents())
    ).withColumn("tags", create_map(lit(1), "lang"))
    docs_df = docs_df.select("*", lit(None).alias("twice"), lit(2).alias("twice"))
    restored_df = restore_columns(
        join_decisions(docs_df, docs_df.select(row_key(docs_df)))
    )
    assert restored_df.columns == docs_df.columns
    assert Counter(map(repr, restored_df.collect())) == Counter(
        map(repr, docs_df.collect())
    )


def test_join_with_materialized_decisions_shuffles_documents_once(spark, no_broadcast):
    docs_df = create_documents_df(spark, make_edge_case_documents()[:3])
    assert (
        get_physical_plan(
            join_decisions(docs_df, materialize(docs_df.select(row_key(docs_df))))
        ).count("Exchange")
        == 2
    )


def test_row_key_depends_on_null_position(spark):
    docs_df = table(
        spark,
        "doc_id long, a string, b string",
        [(1, "x", None), (1, None, "x"), (1, "x", "")],
    )
    assert docs_df.select(row_key(docs_df)).distinct().count() == 3


def test_prefix_sum_of_single_large_group_is_exact_and_avoids_skew(spark, no_broadcast):
    df = spark.range(5_000).select(
        "id", lit("all").alias("group"), xxhash64("id").alias("draw")
    )
    result_df = with_prefix_sum(df, "group", "draw", "id", col("id"), "before")
    _, values, prefix_sums = zip(*rows(result_df, "draw", "id", "before"))
    assert list(prefix_sums) == [0, *np.cumsum(values)[:-1]]
    assert largest_partition_fraction(result_df.where(col("before") >= 0)) < 0.2


def test_each_pair_in_bucket_is_joined_in_exactly_one_small_tile(spark):
    df = spark.range(300).select(
        "id", when(col("id") < 200, 0).otherwise(col("id")).alias("bucket")
    )
    left_df, right_df = assign_tiles(df, df, "id", 20, materialize)
    pairs_df = left_df.join(
        right_df.withColumnRenamed("id", "other"), list(TILE_COLUMNS)
    )
    assert (
        pairs_df.count()
        == pairs_df.select("id", "other").distinct().count()
        == 200 * 200 + 100
    )
    assert (
        max(row["count"] for row in pairs_df.groupBy(*TILE_COLUMNS).count().collect())
        < 40 * 40
    )


def test_star_edges_point_to_smallest_node():
    nodes, roots = to_star_edges(np.array([9, 4, -2, 7, 7]), np.array([4, 5, 5, 8, 7]))
    assert dict(zip(nodes, roots)) == {4: -2, 5: -2, 9: -2, 8: 7}


@pytest.mark.parametrize("links_per_bucket", [25, 10_000])
def test_connected_components_of_chains_and_hubs_are_independent_of_bucket_size(
    spark, links_per_bucket
):
    shuffled_nodes = random.Random(0).sample(range(100, 200), 100)
    edges = [
        *zip(range(99), range(1, 100)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *[(299, n) for n in range(200, 290)],
    ]
    nodes_df = spark.range(300).select(
        col("id").alias("node"), (1000 - col("id")).alias("first_id")
    )
    edges_df = table(spark, "node long, other long", edges).repartition(8)
    actual = rows(
        with_connected_components(nodes_df, edges_df, materialize, links_per_bucket),
        "node",
        "root",
        "component_id",
    )
    roots = reference_connected_components(range(300), edges)
    component_ids = {root: 1000 - node for node, root in roots.items()}
    assert actual == [(node, root, component_ids[root]) for node, root in roots.items()]


def test_bounded_sample_respects_limit_and_is_independent_of_partitioning(spark):
    df = spark.range(5_000).select("id", array("id").alias("values"))
    first_sample, second_sample = (
        bounded_sample(df.repartition(n), "values", xxhash64("id"), 100, 2)
        for n in (1, 7)
    )
    assert (
        60 < len(first_sample) <= 100
        and np.array_equal(first_sample, second_sample)
        and not first_sample[:, 1].any()
    )
    assert len(bounded_sample(df, "values", xxhash64("id"), 9_000, 1)) == 5_000
