"""Bronze layer: raw files ingested unchanged as string columns, with ingestion metadata on each row."""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, crc32, current_timestamp, lit

from spendcells.functions.dates import to_utc_ntz
from spendcells.functions.numbers import null_to_zero
from spendcells.functions.text import empty_to_null, row_hash
from spendcells.operators.checks import measure, require_equal
from spendcells.operators.parallel import run_in_parallel
from spendcells.operators.rows import create_literal_df
from spendcells.plans.lake import Lake
from spendcells.schema import (
    CUSTOMER_COLUMNS,
    MISSING_AMOUNT,
    PLACEHOLDER_CUSTOMER_ID,
    INGESTION_METADATA_SCHEMA,
    TXN_COLUMNS,
    build_string_schema,
)
from spendcells.sources import files
from spendcells.sources.csv_files import publish_folder, read_csv, write_csv
from spendcells.sources.inputs import INPUT_SCHEMAS, read_normalized_input
from spendcells.sources.table import Table

log = logging.getLogger(__name__)

# Holds a delivery's control totals and is stored alongside its CSV files. Spark's reader ignores it.
MANIFEST_FILE_NAME = "_manifest.json"


@dataclass(frozen=True)
class Feed:
    """A raw feed: its input table, file name, columns and the defect metrics that ingestion must preserve."""

    input_name: str
    file_name: str
    columns: Sequence[str]
    defect_totals: Callable[[], dict[str, Column]]


def _customer_defect_metrics() -> dict[str, Column]:
    return {"rows_without_id": count("*") - count(empty_to_null(col("customer_id")))}


def _transaction_defect_metrics() -> dict[str, Column]:
    category_checksum = crc32(col("merchant_category").cast("binary")).cast(
        "decimal(28,0)"
    )
    return {
        "na_amounts": count_if(col("amount") == MISSING_AMOUNT),
        "placeholder_rows": count_if(col("customer_id") == PLACEHOLDER_CUSTOMER_ID),
        "spelling_checksum": null_to_zero(F.sum(category_checksum)).cast("string"),
    }


CUSTOMERS_FEED = Feed(
    "card_customers", "customers.csv", CUSTOMER_COLUMNS, _customer_defect_metrics
)
TRANSACTIONS_FEED = Feed(
    "card_txns", "card_txns.csv", TXN_COLUMNS, _transaction_defect_metrics
)


def with_ingestion_metadata(
    df: DataFrame, columns: Sequence[str], source_file: Column
) -> DataFrame:
    """Add the source file, the ingestion timestamp and a row hash of ``columns``."""
    return df.withColumns(
        {
            "_source_file": source_file,
            "_ingested_at": current_timestamp(),
            "_row_hash": row_hash(columns),
        }
    )


def write_raw_feed(lake: Lake, feed: Feed, df: DataFrame, gzip: bool = False) -> None:
    """Write ``df`` to the raw folder as the feed's CSV files, with a manifest of control totals."""
    staging_dir = f"{lake.temp_dir}/{files.generate_unique_name('delivery')}"
    totals = write_csv(
        df.select(*feed.columns), staging_dir, feed.defect_totals(), gzip=gzip
    )
    files.write_text(
        lake.spark, f"{staging_dir}/{MANIFEST_FILE_NAME}", json.dumps(totals)
    )
    publish_folder(
        lake.spark, staging_dir, f"{lake.raw_dir}/{feed.file_name}", (".csv", ".csv.gz")
    )


def ingest_feed(
    feed: Feed, path: str, table: Table, multiline: bool = False
) -> DataFrame:
    """Overwrite ``table`` with the CSV file or folder at ``path``. ``multiline`` allows line breaks in quoted values.

    The new table is published only if its row count and defect metrics match the source. The
    expected totals come from the manifest, or are computed from the files if there is no manifest.
    """
    spark = table.spark
    schema = build_string_schema(feed.columns)
    metrics = {"rows": count("*"), **feed.defect_totals()}
    if files.is_folder(spark, path) and files.exists(
        spark, f"{path}/{MANIFEST_FILE_NAME}"
    ):
        expected_totals = json.loads(
            files.read_text(spark, f"{path}/{MANIFEST_FILE_NAME}")
        )
        multiline = expected_totals.pop("multiline", multiline)
    else:
        source_df = read_csv(spark, path, schema, multiline, malformed="bad_line")
        expected_totals = measure(source_df, **metrics, malformed=count("bad_line"))
        if malformed_count := expected_totals.pop("malformed"):
            log.warning(
                "%d lines of %s have too few or too many fields, and land padded or cut",
                malformed_count,
                path,
            )

    def check_control_totals(ingested_df: DataFrame) -> None:
        require_equal(
            f"landing of {feed.file_name}",
            measure(ingested_df, **metrics),
            expected_totals,
        )

    raw_df = read_csv(spark, path, schema, multiline)
    return table.replace(
        with_ingestion_metadata(raw_df, feed.columns, lit(feed.file_name)),
        audit=check_control_totals,
    )


def read_streamed_bronze(lake: Lake) -> DataFrame:
    """Read the transactions that the Bronze stream has committed so far."""
    schema = f"{INPUT_SCHEMAS['card_txns']}, {INGESTION_METADATA_SCHEMA}"
    if not files.exists(lake.spark, lake.streamed_bronze_dir):
        return create_literal_df(lake.spark, [], schema)
    return lake.spark.read.schema(schema).parquet(lake.streamed_bronze_dir)


def read_bronze(lake: Lake) -> DataFrame:
    """Read all Bronze transactions: the full load, incremental deliveries and the stream.

    For batch-loaded rows, ``arrived_at`` is the ingestion timestamp.
    """
    batch_df = lake.bronze_transactions.read().unionByName(
        lake.bronze_deliveries.read()
    )
    return batch_df.withColumn(
        "arrived_at", to_utc_ntz(col("_ingested_at"))
    ).unionByName(read_streamed_bronze(lake))


def write_bronze_from_inputs(lake: Lake, data_dir: str) -> None:
    """Write both Bronze tables directly from the input tables, skipping the CSV round trip."""

    def write_table(feed: Feed, table: Table) -> None:
        input_df = read_normalized_input(lake.spark, data_dir, feed.input_name)
        table.replace(
            with_ingestion_metadata(input_df, feed.columns, lit(feed.file_name))
        )

    run_in_parallel(
        lake.spark,
        lambda: write_table(TRANSACTIONS_FEED, lake.bronze_transactions),
        lambda: write_table(CUSTOMERS_FEED, lake.bronze_customers),
    )


def bronze_customers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the customer master as CSV, ingest it unchanged, and return the Bronze table."""
    lake = Lake(spark, root)
    return _write_and_ingest_feed(lake, data_dir, CUSTOMERS_FEED, lake.bronze_customers)


def bronze_transactions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the transactions as CSV, ingest them with all defects and duplicates, and return the Bronze table."""
    lake = Lake(spark, root)
    return _write_and_ingest_feed(
        lake, data_dir, TRANSACTIONS_FEED, lake.bronze_transactions
    )


def _write_and_ingest_feed(
    lake: Lake, data_dir: str, feed: Feed, table: Table
) -> DataFrame:
    write_raw_feed(
        lake, feed, read_normalized_input(lake.spark, data_dir, feed.input_name)
    )
    return ingest_feed(feed, f"{lake.raw_dir}/{feed.file_name}", table)
