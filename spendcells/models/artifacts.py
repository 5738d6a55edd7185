"""Persist fitted models and their evaluation metrics."""

import logging

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from spendcells.operators.parallel import run_in_parallel
from spendcells.operators.rows import create_literal_df
from spendcells.sources import files
from spendcells.sources.table import Table, save

log = logging.getLogger(__name__)


def save_model(spark: SparkSession, model: MLWritable, folder: str) -> None:
    """Save the model as the latest version in ``folder``, retaining earlier versions."""
    version = files.generate_unique_name(
        f"{len(files.list_names(spark, f'{folder}/models/_complete')) + 1:06d}"
    )
    model.save(f"{folder}/models/{version}")
    files.write_text(spark, f"{folder}/models/_complete/{version}")


def save_model_and_result(
    result_df: DataFrame, table_name: str, model: MLWritable, folder: str
) -> DataFrame:
    """Save the model, write ``result_df`` alongside it as ``table_name``, and return the saved table."""
    spark = result_df.sparkSession
    saved_df, _ = run_in_parallel(
        spark,
        lambda: save(result_df, f"{folder}/{table_name}"),
        lambda: save_model(spark, model, folder),
    )
    return saved_df


def latest_model_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest model version in ``folder``."""
    return (
        f"{folder}/models/{files.list_names(spark, f'{folder}/models/_complete')[-1]}"
    )


def report_metrics(spark: SparkSession, folder: str, **metrics: float | None) -> None:
    """Log the metrics and save them alongside the model."""
    log.info("%s: %s", folder, metrics)
    table = _metrics_table(spark, folder)
    table.replace(create_literal_df(spark, metrics.items(), table.schema))


def read_metrics(spark: SparkSession, folder: str) -> dict[str, float | None]:
    """Return the most recently reported metrics for the model in ``folder``."""
    return dict(_metrics_table(spark, folder).read().collect())


def _metrics_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/metrics", "metric string, value double")
