"""Creating small literal DataFrames, and exploding one row into several."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    inline,
    least,
    lit,
    sequence,
    struct,
)
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike ``createDataFrame``, this starts no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    parsed = from_json(
        lit(json.dumps(records, default=str)),
        ArrayType(struct_type),
        {"mode": "FAILFAST"},
    )
    df = spark.range(0, 1, 1, 1).select(inline(parsed))
    return df if records else df.limit(0)


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Build a generator expression that emits one row per mapping, with the mapping's keys as columns."""
    return inline(
        array(
            *[
                struct(*[value.alias(name) for name, value in row.items()])
                for row in rows
            ]
        )
    )


def expand_ranges(
    df: DataFrame, start_col: str, end_col: str, output_col: str, piece: int = 100_000
) -> DataFrame:
    """Explode each row into one row per integer from ``start_col`` to ``end_col``, inclusive.

    Long ranges are split into chunks of ``piece`` values and repartitioned across tasks.
    """
    other_cols = [column for column in df.columns if column not in (start_col, end_col)]
    chunks = df.withColumn(
        start_col, explode(sequence(start_col, end_col, lit(piece)))
    ).repartition(*df.columns)
    return chunks.select(
        *other_cols,
        explode(sequence(start_col, least(end_col, col(start_col) + piece - 1))).alias(
            output_col
        ),
    )
