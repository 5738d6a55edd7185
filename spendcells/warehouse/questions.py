"""Standard segmentation queries over the loaded warehouse table.

The table retains duplicate lines and re-exported months, so queries first deduplicate it with ``get_latest_cells``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from spendcells.analytics.dominance import (
    customers_with_top_category_mismatch,
    top_category_by_spend,
)
from spendcells.analytics.shares import mean_monthly_shares
from spendcells.analytics.switches import count_switchers, first_last_switches
from spendcells.operators.dedupe import first_per_key
from spendcells.operators.joins import join_skewed
from spendcells.schema import CUSTOMER_MONTH_KEY
from spendcells.warehouse.load import Warehouse
from spendcells.warehouse.stage import classify_input_uploads
from spendcells.warehouse.upsert import get_latest_cells


def get_top_spend_rows(cells: DataFrame) -> DataFrame:
    """Return each customer-month's highest-spend row, flagged as dominant. The loaded flags can be wrong."""
    order_by = [desc("spend"), "merchant_category", "spend_share"]
    return first_per_key(cells, CUSTOMER_MONTH_KEY, order_by).withColumn(
        "is_dominant", lit(1)
    )


def run_analytics_queries(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return each query's result by name. An export's files count as one upload because a month may span files."""
    uploads = warehouse.loaded_uploads().select("upload_id", "export_id", "uploaded_at")
    loaded_rows = join_skewed(
        warehouse.table.require_written().read(), uploads, "upload_id", "left"
    )
    cells = get_latest_cells(loaded_rows.withColumn("upload_id", col("export_id")))
    dominant_cells = get_top_spend_rows(cells)
    return {
        "customer_category_share": mean_monthly_shares(cells),
        "dominant_by_spend": top_category_by_spend(dominant_cells),
        "switcher_count": count_switchers(dominant_cells),
        "switchers_first_last": first_last_switches(dominant_cells),
        "always_disagreeing_customers": customers_with_top_category_mismatch(cells),
    }


def warehouse_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the loaded monthly shares per customer and category, for history without transaction-level data."""
    return mean_monthly_shares(_load_input_cells(spark, data_dir))


def warehouse_dominant_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each loaded customer-month to its highest-spend category, ignoring the loaded dominant flags."""
    return top_category_by_spend(get_top_spend_rows(_load_input_cells(spark, data_dir)))


def warehouse_switchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers whose dominant category differs between their first and last loaded month."""
    return first_last_switches(get_top_spend_rows(_load_input_cells(spark, data_dir)))


def _load_input_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_cells(classify_input_uploads(spark, data_dir).rows("uploaded_at"))
