"""Incremental updates must match a full rebuild, regardless of batching, replays or interruptions."""

import random

import pytest
from pyspark.sql.functions import col, format_string

from spendcells.functions.text import serial_range
from spendcells.operators.checks import CheckFailed
from spendcells.operators.rows import create_literal_df
from spendcells.plans.lake import Lake
from spendcells.plans.master import merge_customer_files
from spendcells.plans.silver import read_rejects, read_silver, write_silver
from spendcells.schema import CUSTOMER_COLUMNS
from tests.helpers import build_test_lake, customer, rows, write_csv_file
from tests.odd_inputs import make_edge_case_tables

EDGE_CASE_TABLES = make_edge_case_tables()


def assert_same_layers(lake: Lake, rebuilt_lake: Lake) -> None:
    assert rows(read_silver(lake)) == rows(read_silver(rebuilt_lake))
    assert rows(read_rejects(lake)) == rows(read_rejects(rebuilt_lake))
    assert rows(lake.gold.read()) == rows(rebuilt_lake.gold.read())


def test_serial_range_bounds_bucket_count_and_size(spark):
    ids_df = spark.range(0, 10**12, 10**7 + 19).select(
        format_string("T%012d", "id").alias("id")
    )
    bucket_sizes = [
        row["count"]
        for row in ids_df.groupBy(serial_range(col("id"))).count().collect()
    ]
    assert len(bucket_sizes) < 1_000 and max(bucket_sizes) < 0.01 * sum(bucket_sizes)
    edge_case_df = create_literal_df(
        spark, [(None,), ("no digits",), ("9" * 30,)], "id string"
    )
    assert (
        rows(edge_case_df.select(serial_range(col("id")).alias("range"))) == [(0,)] * 3
    )


def test_rejects_customer_file_with_missing_fields(spark, tmp_path):
    lake = build_test_lake(spark, [], [customer("C1")])
    customers_path = write_csv_file(
        tmp_path / "customers.csv", CUSTOMER_COLUMNS, [("C1", "Port")]
    )
    with pytest.raises(CheckFailed, match="malformed_lines is 1"):
        merge_customer_files(lake, customers_path)
    assert rows(lake.silver_customers.read()) == [customer("C1")]
