"""Line-level ingestion and auditing of incoming transaction files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from spendcells.functions.numbers import null_to_zero
from spendcells.functions.text import ascii_lower
from spendcells.plans.lake import Lake
from spendcells.schema import TXN_COLUMNS, TXN_SCHEMA
from spendcells.sources.csv_files import is_data_line, with_parsed_fields
from spendcells.sources.inputs import read_input

LANDING_SCHEMA = (
    f"file_name string, line_no bigint, {TXN_SCHEMA}, corrupt_record string"
)
HEADER = ",".join(TXN_COLUMNS)
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def parse_feed(lines_df: DataFrame) -> DataFrame:
    """Parse data lines into the six string columns by position, ignoring header names.

    A line without exactly six fields keeps its parsed values, with the raw line in ``corrupt_record``.
    """
    corrupt_record = when(col("malformed"), col("line_text")).alias("corrupt_record")
    parsed_df = with_parsed_fields(lines_df.where(is_data_line()), TXN_COLUMNS)
    return parsed_df.select("file_name", "line_no", *TXN_COLUMNS, corrupt_record)


def ingest_feed_lines(
    lake: Lake, lines_df: DataFrame, delivery_id: str = ""
) -> DataFrame:
    """Append well-formed rows to the 'landed' partition and malformed rows to 'quarantined', and return both.

    The append is idempotent when a ``delivery_id`` is given.
    """
    table = lake.table(
        "feed_landing", f"{LANDING_SCHEMA}, part string", partition_by=["part"]
    )
    part = when(col("corrupt_record").isNull(), "landed").otherwise("quarantined")
    return table.append(parse_feed(lines_df).withColumn("part", part), delivery_id)


def audit_files(lines_df: DataFrame, delivered_df: DataFrame) -> DataFrame:
    """Validate each file's header and count its malformed, duplicate and previously delivered rows.

    Rows are aggregated by line text and then by ID before the join, so even a hot key is looked up
    only once per file.
    """
    is_valid_header = (col("line_no") == 1) & ascii_lower(col("line_text")).isin(
        HEADER, BYTE_ORDER_MARK + HEADER
    )
    line_counts_df = lines_df.groupBy("file_name", "line_text").agg(
        count_if(is_data_line()).alias("copies"),
        bool_or(is_valid_header).alias("header_ok"),
    )
    copies = col("copies")
    id_counts_df = (
        with_parsed_fields(line_counts_df, TXN_COLUMNS)
        .groupBy("file_name", "txn_id", "malformed")
        .agg(
            bool_or("header_ok").alias("header_ok"),
            F.sum(copies).alias("copies"),
            count_if(copies > 0).alias("texts"),
        )
    )
    known_ids_df = (
        delivered_df.select("txn_id").distinct().withColumn("known", lit(True))
    )
    return (
        id_counts_df.join(known_ids_df, "txn_id", "left")
        .groupBy("file_name")
        .agg(
            bool_or("header_ok").alias("header_ok"),
            F.sum(copies).alias("data_rows"),
            null_to_zero(F.sum(when(col("malformed"), copies))).alias("malformed_rows"),
            F.sum(copies - col("texts")).alias("repeated_rows"),
            null_to_zero(F.sum(when(col("known") & ~col("malformed"), copies))).alias(
                "resent_rows"
            ),
        )
    )


def feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the incoming files, quarantining malformed lines, and return both landed and quarantined rows."""
    return ingest_feed_lines(
        Lake(spark), read_input(spark, data_dir, "feed_lines")
    ).drop("part")


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each incoming file for header drift, malformed lines, duplicates and resent transactions."""
    return audit_files(
        read_input(spark, data_dir, "feed_lines"),
        read_input(spark, data_dir, "card_txns"),
    )
