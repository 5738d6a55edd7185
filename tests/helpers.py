"""Helpers for building small test inputs and comparing results."""

import csv
import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from spendcells.operators.rows import create_literal_df
from spendcells.plans.gold import build_gold, derive_gold
from spendcells.plans.lake import Lake
from spendcells.plans.silver import write_silver
from spendcells.sources.inputs import INPUT_SCHEMAS, nullify_empty_strings
from spendcells.sources.scratch import materialize
from spendcells.sqlspec import build_statement

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def txn(
    txn_id,
    customer_id="C1",
    day="2025-01-05",
    merchant="M1",
    category="Fuel",
    amount="10.00",
    arrived=None,
) -> tuple:
    """Build a synthetic ``card_txns`` row with valid defaults."""
    return (
        txn_id,
        customer_id,
        day,
        merchant,
        category,
        amount,
        arrived or datetime(2025, 1, 6),
    )


def customer(customer_id, city="Town", card_type="Gold", age_band="18-25") -> tuple:
    """Build a synthetic ``card_customers`` row."""
    return (customer_id, city, card_type, age_band)


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from the rows, using the schema of the named input table."""
    return create_literal_df(spark, rows, INPUT_SCHEMAS[table_name])


def write_csv_file(path: Path, columns: Sequence[str], rows: Iterable[Sequence]) -> str:
    """Write a CSV file with a header, as an upstream system would deliver it."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows(
            [columns, *[row[: len(columns)] for row in rows]]
        )
    return str(path)


def build_test_lake(
    spark: SparkSession, txns: Iterable[Sequence], customers: Iterable[Sequence]
) -> Lake:
    """Create a lake and build its Silver and Gold layers from the given rows."""
    lake = Lake(spark)
    write_silver(
        lake,
        nullify_empty_strings(create_input_df(spark, "card_txns", txns)),
        nullify_empty_strings(create_input_df(spark, "card_customers", customers)),
    )
    build_gold(lake)
    return lake


def build_gold_df(
    spark: SparkSession, purchases: Sequence[tuple[str, str, str, object]]
) -> DataFrame:
    """Build Gold cells from synthetic (customer ID, month, category, amount) purchases."""
    txns = [
        txn(f"T{i}", customer_id, f"{month}-01", category=category, amount=str(amount))
        for i, (customer_id, month, category, amount) in enumerate(purchases)
    ]
    customers = map(customer, sorted({purchase[0] for purchase in purchases}))
    return materialize(
        derive_gold(
            create_input_df(spark, "card_txns", txns),
            create_input_df(spark, "card_customers", customers),
        )
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def largest_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the DataFrame's largest partition."""
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def write_table(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write the rows to a Parquet file, using the schema of the named input table."""
    columns = [column.split() for column in INPUT_SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_inputs(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    for table_name in INPUT_SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def run_reference_sql(
    data_dir: str, statement_name: str, query: str = "SELECT * FROM result"
) -> duckdb.DuckDBPyRelation:
    """Run ``query`` in DuckDB, where ``result`` is the output of the named statement over ``data_dir``."""
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    connection.execute(f"CREATE TABLE result AS {build_statement(statement_name)}")
    return connection.sql(query)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return _sort_rows(df.select(*columns or df.columns).collect())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, including duplicates, in any order. Floats are compared with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _sort_rows(unsorted_rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, unsorted_rows), key=sort_key)
