"""Document quality scoring with a Bradley-Terry ranking model, thresholded at a quantile of the corpus's scores.

A document's raw score (``merit``) is linear in its text features. The probability that one document
is preferred to another is the logistic function of their raw score difference, so the weights minimise
a logistic loss on feature differences. Raw scores are only defined up to an offset, which the cutoff fixes.
"""

import re
import string
from collections import Counter
from dataclasses import dataclass
from math import log, log1p
from operator import eq

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count_if,
    exp,
    greatest,
    lit,
    when,
    xxhash64,
)

from spendcells.llm.corpus import (
    restore_columns,
    row_key,
    text_or_empty,
    join_decisions,
)
from spendcells.llm.sampling import bounded_sample
from spendcells.llm.workers import ship_package
from spendcells.operators.joins import join_skewed
from spendcells.sources.scratch import materialize, scratch

FEATURES = (
    "capital_share",
    "digit_share",
    "stop_share",
    "symbol_share",
    "space_share",
    "line_break_share",
    "log_words",
    "log_word_length",
    "short_word_share",
    "plain_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "distinct_line_share",
    "sentence_line_share",
    "compressed_share",
)
# Each feature's effect is piecewise linear with knots at these quantiles, so both extremes can be penalised.
KNOT_QUANTILES = (0.1, 0.5, 0.9)
# Number of bins in the histogram used to approximate raw score quantiles.
RAW_SCORE_BINS = 16_384

_STOP_PUNCTUATION = ".,"
_BYTE_CLASSES = [
    list(characters.encode())
    for characters in (
        string.ascii_uppercase,
        string.digits,
        _STOP_PUNCTUATION,
        "".join(sorted(set(string.punctuation) - set(_STOP_PUNCTUATION))),
        " \t",
        "\n",
    )
]
_PLAIN_WORD_PATTERN = re.compile(rb"""["'(]?[A-Z]?[a-z\x80-\xff'-]*["')]?[.,;:!?]?""")
_SENTENCE_ENDS = (b".", b"?", b"!", b'"')


@dataclass(frozen=True)
class RankingConfig:
    """Training and threshold settings for the quality ranker.

    Training samples at most ``max_labelled`` labelled documents, up to half of that from each class,
    and draws ``pairs`` random preference pairs from them. ``reject_share`` is the raw score quantile
    used as the cutoff; by default it is the quantile that misclassifies the fewest labels. Scores are
    scaled so that the cutoff maps to ``accept_score``.
    """

    max_labelled: int = 20_000
    pairs: int = 50_000
    ridge: float = 1e-3
    reject_share: float | None = None
    accept_score: float = 0.7
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.accept_score < 1 or not 0 <= (self.reject_share or 0) <= 1:
            raise ValueError("accept_score and reject_share must lie between 0 and 1")


@dataclass(frozen=True)
class Ranker:
    """Piecewise linear model whose raw score is the sum of ``weights[k, f] * max(feature f, knots[k, f])``."""

    knots: np.ndarray
    weights: np.ndarray

    def merit(self, features: Column) -> Column:
        """Return the raw score for an array column of ``FEATURES``."""
        contributions = [
            sum(
                greatest(features[index], lit(knot)) * weight
                for knot, weight in zip(knots, weights)
            )
            for index, (knots, weights) in enumerate(
                zip(self.knots.T.tolist(), self.weights.T.tolist())
            )
        ]
        return sum(contributions)


def extract_text_features(text: bytes) -> list[float] | None:
    """Compute the non-negative ``FEATURES`` over the full text, or return None if it has no words."""
    words = text.split()
    if not words:
        return None
    word_counts = Counter(words)
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return [
        *[byte_counts[byte_class].sum() / len(text) for byte_class in _BYTE_CLASSES],
        log(len(words)),
        log1p(len(text) / len(words)),
        sum(
            count
            for word, count in word_counts.items()
            if len(word) <= 3 and word.isalpha()
        )
        / len(words),
        sum(map(word_counts.get, filter(_PLAIN_WORD_PATTERN.fullmatch, word_counts)))
        / len(words),
        len(word_counts) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        len(set(lines)) / len(lines),
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / len(lines),
        min(len(zstandard.compress(text, 1)) / len(text), 1.0),
    ]


def fit_ranker(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, ridge: float
) -> Ranker:
    """Fit a ranker by Newton's method, where row ``winners[i]`` of ``features`` is preferred to row ``losers[i]``."""
    knots = np.zeros((len(KNOT_QUANTILES) + 1, features.shape[1]))
    if not len(winners):
        return Ranker(knots, np.zeros_like(knots))
    knots[1:] = np.quantile(features, KNOT_QUANTILES, axis=0)
    scale = np.tile(np.maximum(features.std(axis=0), 0.01), len(knots))
    basis = np.maximum(features[:, None, :], knots).reshape(len(features), -1) / scale
    differences = basis[winners] - basis[losers]

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(differences @ candidate)).mean()
            + ridge * candidate @ candidate / 2
        )

    weights = np.zeros(basis.shape[1])
    while True:
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = ridge * weights - differences.T @ error_prob / len(error_prob)
        hessian = (
            (differences.T * (error_prob * (1 - error_prob)))
            @ differences
            / len(error_prob)
        )
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-10:
            return Ranker(knots, (weights / scale).reshape(knots.shape))
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step


def score_quality(
    docs: DataFrame, labels: DataFrame, config: RankingConfig = RankingConfig()
) -> DataFrame:
    """Score each row of ``docs`` (``doc_id``, ``text``) with a ranker trained on ``labels`` (``doc_id``, ``quality``).

    Quality 1 is preferred to 0. Returns ``row_key``, ``doc_id``, ``score`` (0 to 1) and ``accepted``.
    Scores depend only on the text, so identical texts get the same score and the same decision.

    Null or blank texts score 0, are rejected and are excluded from the quantiles. Null labels, labels
    with a null id and conflicting labels are ignored. Unless both classes are present, all non-blank
    texts are accepted. Duplicate rows are each scored. Empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    ship_package(spark)

    @arrow_udf("array<double>")
    def features_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text_features(text.as_py()) for text in texts],
            pa.list_(pa.float64()),
        )

    features_df = materialize(
        docs.select(
            row_key(docs),
            features_udf(text_or_empty().cast("binary")).alias("features"),
        )
    )
    non_blank = features_df.where(col("features").isNotNull()).select(
        "row_key.doc_id", "features"
    )
    with scratch(spark) as store:
        labelled = store(
            join_skewed(non_blank, store(_unambiguous_labels(labels)), "doc_id")
        )
        ranker = _fit_to_labels(labelled, config)
        raw_score = ranker.merit(col("features"))
        cutoff = _compute_cutoff(
            non_blank.select(raw_score.alias("merit")),
            labelled.select(raw_score.alias("merit"), "is_good"),
            config,
        )

    odds = config.accept_score / (1 - config.accept_score)
    score = when(col("features").isNull(), 0.0).otherwise(
        odds / (odds + exp(cutoff - raw_score))
    )
    scored = features_df.select("row_key", "row_key.doc_id", score.alias("score"))
    return scored.withColumn("accepted", col("score") >= config.accept_score)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, config: RankingConfig = RankingConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``score_quality`` accepts, preserving all columns."""
    return restore_columns(
        join_decisions(
            docs,
            score_quality(docs, labels, config).where("accepted").select("row_key"),
        )
    )


def _unambiguous_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.where(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("mean"))
        .where(col("mean").isin(0, 1))
    )
    return consistent_labels.select("doc_id", (col("mean") == 1).alias("is_good"))


def _fit_to_labels(labelled: DataFrame, config: RankingConfig) -> Ranker:
    sample_hash = xxhash64(lit(config.seed), "doc_id", "features")
    positives, negatives = (
        bounded_sample(
            labelled.where(class_filter),
            "features",
            sample_hash,
            config.max_labelled // 2,
            len(FEATURES),
        )
        for class_filter in (col("is_good"), ~col("is_good"))
    )
    num_pairs = config.pairs if len(positives) and len(negatives) else 0
    rng = np.random.default_rng(config.seed)
    winners = rng.permutation(num_pairs) % max(len(positives), 1)
    losers = rng.permutation(num_pairs) % max(len(negatives), 1) + len(positives)
    return fit_ranker(
        np.concatenate([positives, negatives]), winners, losers, config.ridge
    )


def _compute_cutoff(
    raw_scores: DataFrame, labelled: DataFrame, config: RankingConfig
) -> float:
    """Return the raw score at the target quantile of the corpus, midway between the documents on either side."""
    min_score, max_score = raw_scores.agg(F.min("merit"), F.max("merit")).first()
    if min_score == max_score:
        return (min_score or 0.0) - 1
    bin_width = (max_score - min_score) / (RAW_SCORE_BINS - 1)
    binned = raw_scores.unionByName(labelled, allowMissingColumns=True).groupBy(
        F.round((col("merit") - min_score) / bin_width)
    )
    is_good = col("is_good")
    histogram = np.zeros((RAW_SCORE_BINS + 1, 3))
    for bin_index, *bin_counts in binned.agg(
        *map(count_if, (is_good.isNull(), is_good, ~is_good))
    ).collect():
        histogram[int(bin_index) + 1] = bin_counts
    docs_below, positives_below, negatives_below = histogram.cumsum(axis=0).T

    quantiles = docs_below / docs_below[-1]
    reject_share = config.reject_share
    if reject_share is None:
        errors = positives_below + negatives_below[-1] - negatives_below
        reject_share = np.quantile(
            quantiles[errors == errors.min()], 0.5, method="lower"
        )
    edge_indices = np.flatnonzero(
        quantiles == quantiles[quantiles <= reject_share].max()
    )
    return float(min_score + (edge_indices.mean() - 0.5) * bin_width)
