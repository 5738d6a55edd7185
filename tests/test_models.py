"""Tests comparing model output with brute-force references, and with simple baselines on the holdout month."""

import math
from collections import Counter, defaultdict
from statistics import mean, median

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.sql.functions import col, xxhash64

from spendcells.models.artifacts import latest_model_path, read_metrics
from spendcells.models.clusters import (
    assign_clusters,
    behaviour_features,
    cluster_customers,
)
from spendcells.models.forecasts import (
    forecast_dominant,
    forecast_spend,
    score_switches,
)
from spendcells.models.lookalike import propagate_scores
from spendcells.models.unusual_months import monthly_deviations, flag_unusual_months
from spendcells.operators.rows import create_literal_df
from spendcells.plans.gold import derive_gold
from spendcells.plans.layers import load_gold
from spendcells.queries import QUERIES
from spendcells.schema import CATEGORIES, SORTED_CATEGORIES
from spendcells.sources.inputs import read_normalized_input
from spendcells.sources.scratch import materialize
from tests.helpers import assert_same_rows, build_gold_df, rows, run_reference_sql


def get_shares_by_customer(data_dir: str, column: str) -> dict[str, np.ndarray]:
    """Return per-category shares of a Gold column for each customer with a positive total in at least one category."""
    sql = f"SELECT customer_id, merchant_category, greatest(sum({column}), 0) FROM result GROUP BY ALL"
    totals = defaultdict(lambda: np.zeros(len(SORTED_CATEGORIES)))
    for customer_id, category, total in run_reference_sql(
        data_dir, "gold_cells", sql
    ).fetchall():
        totals[customer_id][SORTED_CATEGORIES.index(category)] = total
    return {
        customer_id: values / values.sum()
        for customer_id, values in sorted(totals.items())
        if values.any()
    }


def get_purchase_edges(data_dir: str, condition: str = "true") -> list[tuple[str, str]]:
    sql = f"SELECT DISTINCT customer_id, merchant_id FROM result WHERE amount > 0 AND {condition}"
    return [
        edge
        for edge in run_reference_sql(data_dir, "silver_transactions", sql).fetchall()
        if edge[1] is not None
    ]


def group_by_key(pairs) -> dict[str, list]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def squared_distances_to_centroids(
    points: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    centroids = {label: points[labels == label].mean(axis=0) for label in set(labels)}
    return ((points - np.array([centroids[label] for label in labels])) ** 2).sum(
        axis=1
    )


def test_refined_segments_match_reference_kmeans_after_ten_iterations(
    spark, any_data, tmp_path
):
    shares = get_shares_by_customer(any_data, "spend")
    points = np.array(list(shares.values()))
    centroids = np.eye(8)

    def assign_to_nearest_centroid() -> np.ndarray:
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        return (distances <= distances.min(axis=1, keepdims=True) + 1e-12).argmax(
            axis=1
        )

    for _ in range(10):
        labels = assign_to_nearest_centroid()
        for label in set(labels):
            centroids[label] = points[labels == label].mean(axis=0)
    segments = [SORTED_CATEGORIES[label] for label in assign_to_nearest_centroid()]
    expected = [
        (customer_id, segment, segments.count(segment))
        for customer_id, segment in zip(shares, segments)
    ]
    assert (
        rows(QUERIES["wallet_segment_refinement"](spark, any_data, str(tmp_path)))
        == expected
    )
    saved_centroids = rows(
        spark.read.parquet(str(tmp_path / "centres")), "segment", "wallet"
    )
    assert np.allclose([centroid for _, centroid in saved_centroids], centroids)


def test_lookalike_scores_match_reference_propagation_after_ten_iterations(
    spark, any_data
):
    edges = get_purchase_edges(any_data)
    merchants_by_customer = group_by_key(edges)
    customers_by_merchant = group_by_key(edge[::-1] for edge in edges)
    sql = "SELECT customer_id, spend_segment = 'Travel' FROM result"
    is_seed = dict(run_reference_sql(any_data, "customer_segments", sql).fetchall())
    scores = {
        customer_id: float(is_seed[customer_id])
        for customer_id in merchants_by_customer
    }
    for _ in range(10):
        merchant_scores = {
            m: mean(map(scores.get, customers))
            for m, customers in customers_by_merchant.items()
        }
        scores = {
            c: 0.85 * mean(map(merchant_scores.get, merchants)) + 0.15 * is_seed[c]
            for c, merchants in merchants_by_customer.items()
        }
    expected = [
        (customer_id, is_seed[customer_id], score)
        for customer_id, score in scores.items()
    ]
    assert_same_rows(QUERIES["lookalike_audience"](spark, any_data).collect(), expected)


def test_scores_propagate_only_to_customers_connected_to_a_seed(spark, no_broadcast):
    edges = [("seed", "M1", True), ("near", "M1", False), ("apart", "M2", False)]
    scores_df = propagate_scores(
        create_literal_df(
            spark, edges, "customer_id string, merchant_id string, is_seed boolean"
        ),
        2,
    )
    assert_same_rows(
        rows(scores_df, "customer_id", "score"),
        [("seed", 0.575), ("near", 0.425), ("apart", 0.0)],
    )


def test_clustering_beats_top_category_baseline_and_model_reloads(
    spark, any_data, tmp_path
):
    spend_shares = get_shares_by_customer(any_data, "spend")
    txn_shares = get_shares_by_customer(any_data, "txns")
    points = np.array(
        [
            [*spend_shares[customer_id], *txn_shares[customer_id]]
            for customer_id in spend_shares
        ]
    )
    customer_ids, labels, distances = zip(
        *rows(QUERIES["behaviour_clusters"](spark, any_data, str(tmp_path)))
    )
    assert list(customer_ids) == list(spend_shares) and set(labels) <= set(range(12))
    assert np.allclose(
        distances, squared_distances_to_centroids(points, np.array(labels))
    )
    assert (
        sum(distances)
        <= 0.98
        * squared_distances_to_centroids(points, points[:, :8].argmax(axis=1)).sum()
    )

    model = KMeansModel.load(latest_model_path(spark, str(tmp_path)))
    assignments_df = assign_clusters(
        behaviour_features(load_gold(spark, any_data)), model
    )
    assert rows(assignments_df, "customer_id", "cluster") == list(
        zip(customer_ids, labels)
    )


@pytest.mark.parametrize("kinds", [1, 3])
def test_clustering_handles_fewer_distinct_points_than_clusters(spark, tmp_path, kinds):
    gold_df = build_gold_df(
        spark, [(f"C{n}", "2025-01", CATEGORIES[n % kinds], n) for n in range(7)]
    )
    _, labels, distances = zip(*rows(cluster_customers(gold_df, str(tmp_path))))
    assert len(set(labels)) == kinds and distances == (0,) * 6


def test_category_forecast_roughly_matches_or_beats_last_category_baseline(
    spark, medium_data, tmp_path
):
    predictions = QUERIES["next_dominant_forecast"](
        spark, medium_data, str(tmp_path)
    ).collect()
    labelled_rows = [row for row in predictions if row.actual_category]
    accuracy = mean(
        row.predicted_category == row.actual_category for row in labelled_rows
    )
    baseline = mean(row.last_category == row.actual_category for row in labelled_rows)
    assert len(labelled_rows) >= 500 and accuracy >= baseline - 0.03
    assert all(
        row.predicted_category in CATEGORIES and 0 <= row.confidence <= 1
        for row in predictions
    )
    assert read_metrics(spark, str(tmp_path)) == pytest.approx(
        {"accuracy": accuracy, "baseline_accuracy": baseline}
    )


def test_switch_probabilities_meet_auc_threshold_and_are_calibrated(
    spark, medium_data, tmp_path
):
    probs_by_label = group_by_key(
        rows(
            QUERIES["switch_propensity"](spark, medium_data, str(tmp_path)),
            "switched",
            "probability",
        )
    )
    positives = probs_by_label[True]
    negatives = probs_by_label[False]
    auc = (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2
    assert auc >= 0.68
    assert mean(positives + negatives) == pytest.approx(
        len(positives) / len(positives + negatives), abs=0.12
    )
    assert read_metrics(spark, str(tmp_path))["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )


def test_switch_probabilities_meet_auc_threshold_on_20_percent_sample(
    spark, data_root, tmp_path
):
    txns_df, customers_df = (
        read_normalized_input(spark, f"{data_root}/sf0.1", name)
        for name in ("card_txns", "card_customers")
    )
    score_switches(
        derive_gold(txns_df.where(xxhash64("txn_id") % 5 == 0), customers_df),
        str(tmp_path),
        "2025-05",
    )
    metrics = read_metrics(spark, str(tmp_path))
    assert metrics["area_under_roc"] >= 0.68
    assert metrics["mean_probability"] == pytest.approx(
        metrics["switch_rate"], abs=0.05
    )


def test_spend_forecast_beats_last_spend_baseline(spark, medium_data, tmp_path):
    labelled_rows = (
        QUERIES["next_month_spend_forecast"](spark, medium_data, str(tmp_path))
        .dropna()
        .collect()
    )
    median_error = median(
        abs(row.predicted_spend - float(row.actual_spend)) for row in labelled_rows
    )
    assert median_error <= median(
        abs(row.last_spend - row.actual_spend) for row in labelled_rows
    )
    assert read_metrics(spark, str(tmp_path))["median_error"] == pytest.approx(
        median_error, rel=0.02
    )


@pytest.mark.parametrize(
    "forecast", [forecast_dominant, score_switches, forecast_spend]
)
def test_forecasts_cover_all_active_customers_without_holdout_leakage(
    spark, odd_data, tmp_path, forecast
):
    gold_df = materialize(load_gold(spark, odd_data))

    def predict(df) -> dict[str, float]:
        return {
            row.customer_id: row[-1]
            for row in forecast(df, str(tmp_path), "2025-05").collect()
        }

    predictions = predict(gold_df)
    assert set(predictions) == {
        row.customer_id for row in gold_df.where("month = '2025-05'").collect()
    }
    assert all(map(math.isfinite, predictions.values()))
    assert predict(gold_df.where("month <= '2025-05'")) == pytest.approx(predictions)


@pytest.mark.parametrize(
    "months",
    [["2025-05"], ["2025-03", "2025-04", "2025-05"]],
    ids=["no history", "no change"],
)
def test_forecasts_handle_minimal_training_data(spark, tmp_path, months):
    gold_df = build_gold_df(spark, [("C1", month, "Travel", -50) for month in months])
    args = (gold_df, str(tmp_path), "2025-05")
    assert forecast_dominant(*args).first().predicted_category == "Travel"
    assert 0 <= score_switches(*args).first().probability <= 0.5
    assert forecast_spend(*args).first().predicted_spend == pytest.approx(-50)


def test_recommendations_are_top_ten_unseen_merchants_by_score(spark, any_data):
    seen_by_customer = group_by_key(
        get_purchase_edges(any_data, "txn_date < '2025-06-01'")
    )
    known_merchants = {
        merchant for merchants in seen_by_customer.values() for merchant in merchants
    }
    recs_by_customer = group_by_key(
        (row[0], row[1:])
        for row in rows(QUERIES["merchant_recommendations"](spark, any_data))
    )
    assert set(recs_by_customer) == {
        c
        for c, merchants in seen_by_customer.items()
        if len(merchants) < len(known_merchants)
    }
    for customer_id, recs in recs_by_customer.items():
        ranks, merchants, scores = map(list, zip(*recs))
        unseen_merchants = known_merchants.difference(seen_by_customer[customer_id])
        assert ranks == list(range(1, min(10, len(unseen_merchants)) + 1))
        assert len(unseen_merchants.intersection(merchants)) == len(merchants)
        assert scores == sorted(scores, reverse=True)


def test_recommendation_hit_rate_beats_popularity_baseline(
    spark, medium_data, tmp_path
):
    seen_by_customer = group_by_key(
        get_purchase_edges(medium_data, "txn_date < '2025-06-01'")
    )
    popularity = Counter(
        merchant for merchants in seen_by_customer.values() for merchant in merchants
    )
    popular_merchants = sorted(
        popularity, key=lambda merchant: (-popularity[merchant], merchant)
    )
    holdout_edges = get_purchase_edges(medium_data, "txn_date LIKE '2025-06%'")
    ground_truth = group_by_key(
        (c, m)
        for c, m in holdout_edges
        if c in seen_by_customer and m in popularity and m not in seen_by_customer[c]
    )
    recs_df = QUERIES["merchant_recommendations"](spark, medium_data, str(tmp_path))

    def compute_hit_rate(recs_by_customer: dict[str, list]) -> float:
        return mean(
            bool(set(merchants) & set(recs_by_customer[c]))
            for c, merchants in ground_truth.items()
        )

    hit_rate = compute_hit_rate(
        group_by_key(rows(recs_df, "customer_id", "merchant_id"))
    )
    baseline = compute_hit_rate(
        {
            c: [m for m in popular_merchants if m not in seen_by_customer[c]][:10]
            for c in ground_truth
        }
    )
    assert hit_rate >= baseline
    assert read_metrics(spark, str(tmp_path)) == pytest.approx(
        {"hit_rate": hit_rate, "baseline_hit_rate": baseline}
    )


def test_category_repair_roughly_matches_or_beats_merchant_mode_baseline(
    spark, medium_data, tmp_path
):
    sql = """
        WITH training AS (SELECT * FROM result WHERE txn_date < '2025-06-01'),
        usual AS (SELECT merchant_id, mode(merchant_category) AS guess FROM training GROUP BY ALL)
        SELECT avg((merchant_category = coalesce(guess, (SELECT mode(merchant_category) FROM training)))::INT)
        FROM result LEFT JOIN usual USING (merchant_id) WHERE txn_date >= '2025-06-01'
    """
    ((baseline,),) = run_reference_sql(
        medium_data, "silver_transactions", sql
    ).fetchall()
    holdout_rows = (
        QUERIES["category_repair"](spark, medium_data, str(tmp_path))
        .where("row_kind = 'holdout'")
        .collect()
    )
    accuracy = mean(
        row.predicted_category == row.actual_category for row in holdout_rows
    )
    assert accuracy >= baseline - 0.03
    assert read_metrics(spark, str(tmp_path)) == pytest.approx({"accuracy": accuracy})


def test_every_holdout_and_quarantined_row_gets_one_prediction(spark, odd_data):
    sql = """
        SELECT txn_id, if(reason IS NULL, 'holdout', 'repair'), clean_category FROM result
        WHERE survives AND (reason = 'unknown_category' OR reason IS NULL AND txn_date >= '2025-06-01')
    """
    is_valid = col("predicted_category").isin(*CATEGORIES) & col("confidence").between(
        0, 1
    )
    predictions_df = QUERIES["category_repair"](spark, odd_data).where(is_valid)
    expected = run_reference_sql(odd_data, "judged_transactions", sql).fetchall()
    assert_same_rows(
        rows(predictions_df, "txn_id", "row_kind", "actual_category"), expected
    )


def test_one_off_purchase_is_flagged_but_sustained_shift_changes_segment(spark):
    months = [f"2025-{number:02d}" for number in range(1, 7)]
    regular_purchases = [
        (month, *item)
        for n, month in enumerate(months)
        for item in (("Groceries", 300 + n), ("Fuel", 100))
    ]
    purchases = [
        (customer_id, *purchase)
        for customer_id in ("steady", "holiday", "moved")
        for purchase in regular_purchases
    ]
    purchases += [
        ("holiday", "2025-03", "Travel", 2000),
        ("new", "2025-06", "Travel", 9000),
    ]
    purchases += [("moved", month, "Health", 900) for month in months[4:]]
    flagged_df = flag_unusual_months(build_gold_df(spark, purchases))
    assert rows(
        flagged_df.where("is_unusual"),
        "customer_id",
        "month",
        "dominant_category",
        "steady_category",
    ) == [
        ("holiday", "2025-03", "Travel", "Groceries"),
        ("moved", "2025-05", "Health", "Health"),
        ("moved", "2025-06", "Health", "Health"),
    ]
    assert rows(flagged_df.where("score IS NULL"), "customer_id") == [("new",)]


def test_outlier_month_keeps_steady_category_even_with_no_spend_in_it(spark):
    months = [f"2025-{number:02d}" for number in range(1, 7)]
    base_purchases = [
        (month, *(("Travel", 2000) if month == "2025-03" else ("Groceries", 300)))
        for month in months
    ]
    purchases = [
        (customer_id, *purchase)
        for customer_id in ("plain", "with fuel")
        for purchase in base_purchases
    ]
    purchases += [("with fuel", month, "Fuel", 20) for month in months]
    march_df = flag_unusual_months(build_gold_df(spark, purchases)).where(
        "month = '2025-03'"
    )
    assert (
        rows(march_df, "is_unusual", "dominant_category", "steady_category")
        == [(True, "Travel", "Groceries")] * 2
    )


def test_monthly_deviations_match_numpy_reference(spark, odd_data):
    spend_by_customer = defaultdict(lambda: defaultdict(lambda: np.zeros(8)))
    sql = "SELECT customer_id, month, merchant_category, greatest(spend, 0) FROM result"
    for customer_id, month, category, value in run_reference_sql(
        odd_data, "gold_cells", sql
    ).fetchall():
        spend_by_customer[customer_id][month][CATEGORIES.index(category)] = value
    expected = []
    for customer_id, months in spend_by_customer.items():
        values = np.array(list(months.values()))
        median_total = np.median(values.sum(axis=1))
        l1_distances = np.abs(values - np.median(values, axis=0)).sum(axis=1)
        has_baseline = median_total and len(months) >= 3
        expected += [
            (
                customer_id,
                month,
                float(distance / median_total) if has_baseline else None,
            )
            for month, distance in zip(months, l1_distances)
        ]
    assert_same_rows(
        rows(
            monthly_deviations(load_gold(spark, odd_data)),
            "customer_id",
            "month",
            "departure",
        ),
        expected,
    )
