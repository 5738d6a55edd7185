import numpy as np
import pytest
from pyspark.sql.functions import col, when

from spendcells.llm.quality import (
    FEATURES,
    RankingConfig,
    drop_low_quality,
    fit_ranker,
    score_quality,
    extract_text_features,
)
from spendcells.llm.queries import quality_scores
from tests.helpers import rows
from tests.llm.helpers import (
    doc,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def labels(spark, label_rows):
    return table(spark, "doc_id long, quality int", label_rows)


def generate_corpus(num_docs: int) -> list[tuple]:
    """Generate synthetic documents, deliberately corrupting every fourth one."""
    texts = [generate_text(i, 20 + i) for i in range(num_docs)]
    return [
        doc(n, text if n % 4 else text.upper().replace(" ", "### "))
        for n, text in enumerate(texts)
    ]


def test_feature_extraction_does_not_truncate_long_text():
    features = dict(
        zip(FEATURES, extract_text_features(b"ab " * 100_000 + b"#! " * 100_000))
    )
    assert (
        features["symbol_share"] == pytest.approx(1 / 3)
        and features["plain_word_share"] == 0.5
    )
    assert extract_text_features(b" \n") is None


def test_ranker_recovers_latent_scores_from_noisy_preferences():
    rng = np.random.default_rng(0)
    features = rng.random((400, 2))
    true_scores = 3 * features[:, 0] - 6 * np.abs(features[:, 1] - 0.5)
    left, right = rng.integers(400, size=(2, 40_000))
    left_wins = rng.random(40_000) < 1 / (
        1 + np.exp(true_scores[right] - true_scores[left])
    )
    ranker = fit_ranker(
        features,
        np.where(left_wins, left, right),
        np.where(left_wins, right, left),
        ridge=1e-6,
    )
    fitted_scores = (np.maximum(features[:, None], ranker.knots) * ranker.weights).sum(
        axis=(1, 2)
    )
    assert np.std(fitted_scores - true_scores) < 0.1 * np.std(true_scores)


def test_held_out_labels_are_predicted_without_leaking_into_training(
    spark, medium_data, tmp_path
):
    scores_df = quality_scores(spark, medium_data)
    labels_df = spark.read.parquet(f"{medium_data}/labels.parquet")
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scores_df.collect()
    )
    labelled_df = scores_df.join(labels_df, "doc_id")
    assert (
        np.mean(
            [
                row.predicted == row.quality
                for row in labelled_df.where("held_out").collect()
            ]
        )
        >= 0.97
    )

    flipped_label = when(col("held_out"), 1 - col("quality")).otherwise(col("quality"))
    labelled_df.select("doc_id", flipped_label.alias("quality")).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_data}/documents.parquet")
    assert rows(quality_scores(spark, str(tmp_path))) == rows(scores_df)


def test_rejects_configured_fraction_of_entire_corpus(spark):
    labels_df = labels(spark, [(i, int(i % 4 > 0)) for i in range(40)])
    scores_df = score_quality(
        create_documents_df(spark, generate_corpus(200)),
        labels_df,
        RankingConfig(reject_share=0.6, max_labelled=16),
    )
    accepted = [row[1] for row in rows(scores_df, "score", "accepted")]
    assert accepted == sorted(accepted) and 118 <= accepted.count(False) <= 120


def test_handles_edge_case_documents_and_labels(spark):
    doc_rows = generate_corpus(80) + make_edge_case_documents()
    docs_df = with_conflicting_columns(create_documents_df(spark, doc_rows))
    labels_df = labels(
        spark,
        [
            *[(n, int(n % 4 > 0)) for n in range(40)],
            (1, 1),
            (2, 0),
            (None, 0),
            (41, None),
            (9001, 1),
        ],
    )
    scores_df = score_quality(docs_df, labels_df)
    assert scores_df.count() == len(doc_rows)
    assert (
        rows(scores_df.where("doc_id between 9001 and 9003"), "score", "accepted")
        == [(0.0, False)] * 3
    )
    accepted_df = drop_low_quality(docs_df, labels_df)
    assert accepted_df.columns == docs_df.columns and rows(
        accepted_df, "doc_id"
    ) == rows(scores_df.where("accepted"), "doc_id")
    assert rows(accepted_df.where("doc_id between 0 and 79"), "doc_id") == [
        (n,) for n in range(80) if n % 4
    ]


@pytest.mark.parametrize("known", [[], [(1, 1), (2, 1)]])
def test_accepts_all_documents_when_a_label_class_is_missing(spark, known):
    assert (
        drop_low_quality(
            create_documents_df(spark, generate_corpus(8)), labels(spark, known)
        ).count()
        == 8
    )


def test_empty_input_returns_no_scores(spark):
    assert (
        score_quality(create_documents_df(spark, []), labels(spark, [(1, 1)])).count()
        == 0
    )
