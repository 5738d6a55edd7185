"""Load the medallion layers from a data directory for read-only queries.

If the directory is a lake built by the job, its stored tables are read, so a query costs a single
scan of Gold or Silver. Otherwise it holds the input tables, and the layer is derived from them without
being persisted. A lake layer that was never written raises ``FileNotFoundError`` instead of appearing empty.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spendcells.operators.joins import join_skewed
from spendcells.plans.bronze import read_bronze
from spendcells.plans.gold import derive_gold
from spendcells.plans.lake import Lake
from spendcells.plans.silver import (
    accepted,
    deduplicate_and_validate,
    read_silver,
    get_well_formed_transactions,
)
from spendcells.schema import TXN_COLUMNS
from spendcells.sources.inputs import nullify_empty_strings, read_input


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer master as stored."""
    if lake := Lake.find(spark, data_dir):
        return lake.silver_customers.require_written().read()
    return read_input(spark, data_dir, "card_customers")


def load_raw(spark: SparkSession, data_dir: str, input_name: str) -> DataFrame:
    """Load the 'card_customers' or 'card_txns' input as stored, or the corresponding Bronze table of a lake."""
    if not (lake := Lake.find(spark, data_dir)):
        return read_input(spark, data_dir, input_name)
    if input_name == "card_customers":
        return lake.bronze_customers.require_written().read()
    lake.bronze_transactions.require_written()
    return read_bronze(lake)


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six string columns of the raw transactions, with empty strings converted to null."""
    return nullify_empty_strings(
        load_raw(spark, data_dir, "card_txns").select(*TXN_COLUMNS)
    )


def load_validated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated transactions, with ``reason`` set on rejected rows."""
    if lake := Lake.find(spark, data_dir):
        return lake.survivors.require_written().read()
    return deduplicate_and_validate(
        load_bronze(spark, data_dir), load_customers(spark, data_dir)
    )


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the Silver transactions."""
    if lake := Lake.find(spark, data_dir):
        return _read_stored_silver(lake)
    return accepted(load_validated_transactions(spark, data_dir))


def load_silver_with_attributes(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    """Load the Silver transactions enriched with customer attributes, joining the customer master only once."""
    customers = nullify_empty_strings(load_customers(spark, data_dir)).select(
        "customer_id", *attributes
    )
    if lake := Lake.find(spark, data_dir):
        return join_skewed(_read_stored_silver(lake), customers, "customer_id")
    bronze = load_bronze(spark, data_dir)
    return join_skewed(
        get_well_formed_transactions(bronze), customers, "customer_id", probe=bronze
    )


def load_customer_summary(
    spark: SparkSession, data_dir: str, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate Silver with ``summarize``, which must reduce each customer independently to a few rows.

    Unknown customers are filtered out after aggregation, which avoids a transaction-level join.
    """
    if lake := Lake.find(spark, data_dir):
        return summarize(_read_stored_silver(lake))
    summary = summarize(get_well_formed_transactions(load_bronze(spark, data_dir)))
    return summary.join(
        load_customers(spark, data_dir).select("customer_id"), "customer_id"
    )


def load_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the Gold cells."""
    if lake := Lake.find(spark, data_dir):
        return lake.gold.require_written().read()
    return derive_gold(
        load_bronze(spark, data_dir),
        nullify_empty_strings(load_customers(spark, data_dir)),
    )


def _read_stored_silver(lake: Lake) -> DataFrame:
    lake.survivors.require_written()
    return read_silver(lake)
