import numpy as np
import pytest

from spendcells.llm.kdtree import KdTree
from spendcells.llm.neighbours import (
    SearchConfig,
    chi_square_quantile,
    nearest_neighbours,
)
from spendcells.llm.queries import embedding_neighbours
from tests.helpers import rows
from tests.llm.helpers import (
    cosine_similarity_matrix,
    create_embeddings_df,
    make_degenerate_vectors,
    with_conflicting_columns,
)


def compute_recall(neighbours, vectors: np.ndarray, query_stride: int) -> float:
    """Validate scores and ranking, then return recall@5 against an exact search."""
    exact_scores = cosine_similarity_matrix(vectors, vectors)
    np.fill_diagonal(exact_scores, -np.inf)
    neighbours, query_ids = rows(neighbours), range(0, len(vectors), query_stride)
    assert [row[:2] for row in neighbours] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    assert all(
        score == pytest.approx(exact_scores[query_id, vec_id], abs=1e-12)
        for query_id, _, vec_id, score in neighbours
    )
    assert neighbours == sorted(neighbours, key=lambda row: (row[0], -row[3], row[2]))
    return np.mean(
        [
            score >= np.sort(exact_scores[query_id])[-5] - 1e-12
            for query_id, _, _, score in neighbours
        ]
    )


@pytest.mark.parametrize(
    ("probability", "degrees", "value"),
    [(0.95, 1, 3.841), (0.5, 2, 1.386), (0.99, 8, 20.090)],
)
def test_chi_square_quantiles_match_reference_values(probability, degrees, value):
    assert chi_square_quantile(probability, degrees) == pytest.approx(value, abs=1e-3)


def test_kdtree_leaves_are_balanced_and_leaf_distances_are_lower_bounds():
    points, queries = np.split(
        np.random.default_rng(0).standard_normal((560, 4)), [512]
    )
    tree = KdTree.fit(points, 16)
    leaves = tree.leaf_of(points)
    assert np.bincount(leaves).tolist() == [32] * 16
    assert (
        tree.gaps(queries)[:, leaves]
        <= np.square(queries[:, None] - points).sum(axis=2)
    ).all()


def test_search_prunes_most_leaves_when_neighbours_are_close():
    points = np.random.default_rng(0).standard_normal((4_096, 8))
    within_radius = KdTree.fit(points, 256).gaps(points[:50]) <= SearchConfig().reach(
        np.array(0.995)
    )
    assert within_radius.mean() < 0.1


def test_recall_on_input_embeddings(spark, medium_data):
    embedding_rows = (
        spark.read.parquet(f"{medium_data}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    assert (
        compute_recall(
            embedding_neighbours(spark, medium_data),
            np.array([row.embedding for row in embedding_rows]),
            50,
        )
        >= 0.95
    )


def test_recall_across_many_cells_with_clustered_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((30, 24))[rng.integers(30, size=1_500)] + rng.normal(
        0, 0.3, (1_500, 24)
    )
    vectors[::3] = vectors[0]
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    config = SearchConfig(cell_rows=60, leaf_rows=8, sample_rows=40)
    neighbours_df = nearest_neighbours(
        embeddings_df.where("vec_id % 10 = 0"), embeddings_df, config
    )
    assert compute_recall(neighbours_df, vectors, 10) >= 0.97
    assert rows(neighbours_df.where("query_id = 30"), "vec_id") == [
        (0,),
        (3,),
        (6,),
        (9,),
        (12,),
    ]
    assert rows(neighbours_df.where("query_id = 0"), "vec_id") == [
        (3,),
        (6,),
        (9,),
        (12,),
        (15,),
    ]


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (7, [1e200]),
        (3, [2e-200, 0.0]),
        (4, [-1.0, 0.0]),
        (4, [0.0, 1.0]),
    ]
    embeddings_df = with_conflicting_columns(
        create_embeddings_df(
            spark, [*valid_rows, (None, [1.0, 0.0]), *make_degenerate_vectors(2)]
        )
    )
    neighbours_df = nearest_neighbours(
        embeddings_df.where("vec_id % 50 = 0"), embeddings_df
    )
    assert rows(neighbours_df) == [(0, 1, 3, 1.0), (0, 2, 7, 1.0), (0, 3, 4, -1.0)]


def test_returns_no_rows_without_candidates(spark):
    assert (
        nearest_neighbours(
            create_embeddings_df(spark, [(1, [1.0])]), create_embeddings_df(spark, [])
        ).count()
        == 0
    )
