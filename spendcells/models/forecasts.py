"""Forecast next month's dominant category, switch probability and spend.

All three models train on pairs of consecutive months up to ``last_month`` and predict for customers
active in that month. The following month is held out and used only for evaluation. Each model is
saved to ``folder`` with its predictions and metrics.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    lit,
    max_by,
    percentile_approx,
    sinh,
    struct,
)

from spendcells.analytics.dominance import dominant_category_rows
from spendcells.functions.dates import month_index
from spendcells.models.artifacts import report_metrics, save_model_and_result
from spendcells.models.habits import (
    MAX_LEVEL_GAP,
    category_history_features,
    dominant_category_features,
    spend_history_features,
)
from spendcells.operators.checks import measure
from spendcells.operators.rows import create_literal_df
from spendcells.operators.task_sizes import small_scans
from spendcells.plans.layers import load_gold
from spendcells.schema import CATEGORIES, CELL_KEY, CUSTOMER_MONTH_KEY
from spendcells.sources.scratch import materialize, get_work_folder

LAST_TRAINING_MONTH = "2025-05"
HISTORY_FEATURES = (
    "share",
    "visit_share",
    "share_before",
    "led_before",
    "mean_share",
    "mean_visit_share",
    "lead_rate",
)
DOMINANCE_FEATURES = (*HISTORY_FEATURES, "leads")
LEAD_STRENGTH_FEATURES = (
    "usual_visits",
    "history_trust",
    "firm_lead",
    "firm_mean_share",
    "firm_mean_lead",
    "firm_money_lead",
)
SWITCH_FEATURES = (
    *HISTORY_FEATURES,
    "rival_share",
    "rival_mean_share",
    "activity",
    *LEAD_STRENGTH_FEATURES,
    *CATEGORIES[1:],
)
SPEND_FEATURES = ("last_gap", "mean_gap")


def forecast_dominant(gold: DataFrame, folder: str, last_month: str) -> DataFrame:
    """Predict each active customer's most likely dominant category for next month.

    A single logistic regression scores every category from the customer's history in it. The top score wins,
    with ties going to the current dominant category. Accuracy is reported against a last-category baseline.
    """
    training_df, holdout_df = _split_train_holdout(gold, last_month)
    features_df = materialize(
        category_history_features(training_df).select(
            *CUSTOMER_MONTH_KEY, "category", *DOMINANCE_FEATURES, "leads_next"
        )
    )
    model = _fit_logistic(features_df, DOMINANCE_FEATURES, col("leads_next"))
    probability = col("chance")
    predictions_df = (
        features_df.where(col("month") == last_month)
        .withColumn("chance", _predict_probability(model, DOMINANCE_FEATURES))
        .groupBy("customer_id")
        .agg(
            max_by("category", "leads").alias("last_category"),
            F.max(struct(probability, "leads", "category"))["category"].alias(
                "predicted_category"
            ),
            (F.max(probability) / F.sum(probability)).alias("confidence"),
        )
        .join(holdout_df, "customer_id", "left")
        .select(
            "customer_id",
            "last_category",
            "actual_category",
            "predicted_category",
            "confidence",
        )
    )

    def accuracy(prediction_col: str) -> Column:
        return avg((col(prediction_col) == col("actual_category")).cast("double"))

    predictions_df = save_model_and_result(predictions_df, "predictions", model, folder)
    metrics = measure(
        predictions_df,
        accuracy=accuracy("predicted_category"),
        baseline_accuracy=accuracy("last_category"),
    )
    report_metrics(gold.sparkSession, folder, **metrics)
    return predictions_df


def score_switches(gold: DataFrame, folder: str, last_month: str) -> DataFrame:
    """Predict each active customer's probability of switching dominant category next month.

    Fits a logistic regression on the margin and historical consistency of the current dominant category.
    ROC AUC and calibration are reported on the holdout month.
    """
    training_df, holdout_df = _split_train_holdout(gold, last_month)
    features_df = materialize(dominant_category_features(training_df))
    model = _fit_logistic(features_df, SWITCH_FEATURES, 1 - col("leads_next"))
    last_month_df = features_df.where(col("month") == last_month)
    predictions_df = last_month_df.join(holdout_df, "customer_id", "left").select(
        "customer_id",
        (col("actual_category") != col("category")).alias("switched"),
        _predict_probability(model, SWITCH_FEATURES).alias("probability"),
    )

    predictions_df = save_model_and_result(predictions_df, "predictions", model, folder)
    evaluation_df = predictions_df.dropna().withColumn(
        "label", col("switched").cast("double")
    )
    metrics = measure(
        evaluation_df, switch_rate=avg("label"), mean_probability=avg("probability")
    )
    has_both_classes = 0 < (metrics["switch_rate"] or 0) < 1
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            evaluation_df
        )
        if has_both_classes
        else None
    )
    report_metrics(gold.sparkSession, folder, area_under_roc=auc, **metrics)
    return predictions_df


def forecast_spend(gold: DataFrame, folder: str, last_month: str) -> DataFrame:
    """Predict each active customer's net spend for next month.

    A linear regression predicts the deviation from the customer's typical spend level, so one model
    serves both fleet accounts and rarely used cards. Median absolute error is reported against a
    last-month baseline.
    """
    training_df, holdout_df = _split_train_holdout(gold, last_month)
    features_df = spend_history_features(training_df)
    estimator = LinearRegression(regParam=1e-4)
    model = _fit_with_priors(
        estimator,
        features_df,
        SPEND_FEATURES,
        col("next_gap"),
        prior_labels=(-MAX_LEVEL_GAP, MAX_LEVEL_GAP),
    )
    predicted_spend = sinh(col("usual") + _linear_score(model, SPEND_FEATURES))
    predictions_df = (
        features_df.where(col("month") == last_month)
        .join(holdout_df, "customer_id", "left")
        .select(
            "customer_id",
            "last_spend",
            "actual_spend",
            predicted_spend.alias("predicted_spend"),
        )
    )

    def median_absolute_error(prediction_col: str) -> Column:
        return percentile_approx(
            F.abs(col(prediction_col) - col("actual_spend")).cast("double"), 0.5
        )

    predictions_df = save_model_and_result(predictions_df, "predictions", model, folder)
    metrics = measure(
        predictions_df,
        median_error=median_absolute_error("predicted_spend"),
        baseline_median_error=median_absolute_error("last_spend"),
    )
    report_metrics(gold.sparkSession, folder, **metrics)
    return predictions_df


def next_dominant_forecast(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Predict each active customer's dominant category for next month, so offers can be chosen in advance."""
    return forecast_dominant(
        load_gold(spark, data_dir), get_work_folder(spark, root), LAST_TRAINING_MONTH
    )


def switch_propensity(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Score how likely each active customer is to change dominant category next month."""
    return score_switches(
        load_gold(spark, data_dir), get_work_folder(spark, root), LAST_TRAINING_MONTH
    )


def next_month_spend_forecast(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Predict each active customer's net spend for next month, to size offers."""
    return forecast_spend(
        load_gold(spark, data_dir), get_work_folder(spark, root), LAST_TRAINING_MONTH
    )


def _split_train_holdout(
    gold: DataFrame, last_month: str
) -> tuple[DataFrame, DataFrame]:
    """Return the training cells up to ``last_month`` and each customer's actuals for the following month."""
    with small_scans(gold.sparkSession):
        cells_df = materialize(
            gold.select(
                *CELL_KEY, "txns", "spend", "customer_month_spend", "is_dominant"
            )
        )
    next_month_df = dominant_category_rows(cells_df).where(
        month_index(col("month")) == month_index(lit(last_month)) + 1
    )
    holdout_df = next_month_df.select(
        "customer_id",
        col("dominant_category").alias("actual_category"),
        col("customer_month_spend").alias("actual_spend"),
    )
    return cells_df.where(col("month") <= last_month), holdout_df


def _fit_logistic(rows: DataFrame, feature_cols: Sequence[str], label: Column) -> Model:
    """Fit a logistic regression by Newton's method, which converges in a few passes with so few features."""
    estimator = GeneralizedLinearRegression(family="binomial", regParam=1e-4, tol=1e-2)
    return _fit_with_priors(estimator, rows, feature_cols, label, prior_labels=(0, 1))


def _fit_with_priors(
    estimator: Estimator,
    rows: DataFrame,
    feature_cols: Sequence[str],
    label: Column,
    prior_labels: Sequence[float],
) -> Model:
    """Fit the estimator on the labelled rows plus one all-zero pseudo-observation per prior label.

    The pseudo-observations make the model give neutral predictions instead of failing when the
    history is too short to contain examples of every outcome.
    """
    pseudo_observations = [([0.0] * len(feature_cols), value) for value in prior_labels]
    prior_df = create_literal_df(
        rows.sparkSession, pseudo_observations, "features array<double>, label double"
    )
    training_df = (
        rows.select(array(*feature_cols).alias("features"), label.alias("label"))
        .dropna()
        .unionByName(prior_df)
    )
    return estimator.fit(
        training_df.withColumn("features", array_to_vector("features"))
    )


def _linear_score(model: Model, feature_cols: Sequence[str]) -> Column:
    """Build the linear predictor as a column expression, avoiding vector conversion and shipping the model to tasks."""
    terms = [
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients.toArray())
    ]
    return sum(terms, lit(model.intercept))


def _predict_probability(model: Model, feature_cols: Sequence[str]) -> Column:
    return 1 / (1 + exp(-_linear_score(model, feature_cols)))
