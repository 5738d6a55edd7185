"""Readers for the card issuer's input tables, each a Parquet file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendcells.functions.text import empty_to_null
from spendcells.schema import CUSTOMER_SCHEMA, TXN_SCHEMA

INPUT_SCHEMAS = {
    "card_customers": CUSTOMER_SCHEMA,
    "card_txns": f"{TXN_SCHEMA}, arrived_at timestamp_ntz",
    "customer_refresh": f"row_no bigint, {CUSTOMER_SCHEMA}",
    "feed_lines": "file_name string, line_no bigint, line_text string",
    "stage_uploads": (
        "upload_id bigint, file_name string, file_checksum string, uploaded_at timestamp_ntz, "
        "declared_rows bigint"
    ),
    "stage_lines": "upload_id bigint, line_no bigint, line_text string",
    "load_log": (
        "load_id bigint, table_name string, file_name string, file_checksum string, "
        "last_load_time timestamp_ntz, row_count bigint, row_parsed bigint, status string"
    ),
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table exactly as stored."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_normalized_input(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read an input table with empty strings converted to null, matching CSV ingestion."""
    return nullify_empty_strings(read_input(spark, data_dir, table_name))


def nullify_empty_strings(df: DataFrame) -> DataFrame:
    """Replace empty strings with null, the only change that CSV ingestion makes to the data."""
    return df.withColumns(
        {
            name: empty_to_null(col(name))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )
