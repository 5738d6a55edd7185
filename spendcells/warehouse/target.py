"""The warehouse table's schema, and validation of Gold against it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline

from spendcells.operators.conform import (
    DecimalField,
    TextField,
    validation_errors,
    target_schema,
)
from spendcells.plans.gold import with_warehouse_share
from spendcells.plans.layers import load_gold
from spendcells.schema import CELL_KEY

TABLE_NAME = "GOLD_CUSTOMER_CATEGORY_MONTH"

# The warehouse table's columns in file order, with their maximum lengths and precisions. All are NOT NULL.
TARGET_COLUMNS = (
    TextField("customer_id", 16),
    TextField("city", 32),
    TextField("card_type", 16),
    TextField("age_band", 16),
    TextField("month", 7),
    TextField("merchant_category", 32),
    DecimalField("txns", "decimal(10,0)", "bigint"),
    DecimalField("spend", "decimal(14,2)"),
    DecimalField("customer_month_spend", "decimal(14,2)"),
    DecimalField("spend_share", "decimal(9,6)"),
    DecimalField("is_dominant", "decimal(1,0)", "int"),
)
TARGET_SCHEMA = target_schema(TARGET_COLUMNS)


def find_schema_violations(gold: DataFrame) -> DataFrame:
    """Return one row per cell and column that violates the warehouse schema."""
    cells = with_warehouse_share(gold)
    return cells.select(
        *CELL_KEY, inline(array(*validation_errors(cells, TARGET_COLUMNS)))
    ).dropna(subset="fault")


def gold_conform_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the Gold values that violate the warehouse's length, precision or NOT NULL constraints."""
    return find_schema_violations(load_gold(spark, data_dir))
