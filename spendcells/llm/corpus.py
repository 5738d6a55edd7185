"""Shared helpers for document operators: word counts, row keys, and joining decisions back to documents.

Operators compute decisions on narrow rows identified only by ``row_key``. The caller's columns are
packed into a struct so their names cannot collide with the operator's own columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    length,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

# A word is a sequence of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(col_name), lit(""))


def valid_utf8_text(col_name: str = "text") -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD, since Python workers cannot decode it."""
    return make_valid_utf8(text_or_empty(col_name))


def word_count(col_name: str = "text") -> Column:
    """Count the words in the text column, returning 0 for null."""
    return regexp_count(text_or_empty(col_name), lit(WORD_PATTERN)).cast("long")


def row_key(docs_df: DataFrame) -> Column:
    """Build a row key from ``doc_id`` and a hash of all columns. Only exact duplicate rows share a key.

    The key is never null. It sorts by ``doc_id`` (nulls last), then by hash.
    """
    # Positional names handle arbitrary or duplicate column names. Casting to string makes every type hashable.
    field_names = [f"c{index}" for index in range(len(docs_df.columns))]
    values = struct("*").cast(
        StructType([StructField(name, StringType()) for name in field_names])
    )
    content_hash = xxhash64(values, *[values[name].isNull() for name in field_names])
    # Nullable fields match the type of a materialized key. A cast in the join would add a second shuffle.
    key_type = f"struct<unnamed: boolean, doc_id: {docs_df.select('doc_id').dtypes[0][1]}, content: long>"
    return (
        struct(col("doc_id").isNull(), "doc_id", content_hash)
        .cast(key_type)
        .alias("row_key")
    )


def join_decisions(
    docs_df: DataFrame, decisions_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Deduplicate ``docs_df`` and join it to ``decisions_df`` on ``row_key``, shuffling the text only once.

    The original columns are in the ``row`` struct, and ``copies`` counts the row's occurrences in ``docs_df``.
    """
    keyed_df = docs_df.select(row_key(docs_df), struct("*").alias("row"))
    distinct_df = keyed_df.groupBy("row_key").agg(
        first("row").alias("row"), count("*").alias("copies")
    )
    return distinct_df.join(decisions_df, "row_key", how)


def restore_columns(
    joined_df: DataFrame, *extra_columns: str, text: Column | None = None
) -> DataFrame:
    """Unpack the original columns from ``join_decisions`` output and add ``extra_columns``, overwriting by name.

    If given, ``text`` replaces the text column, and ``n_chars`` (if present) is recomputed where the text changed.
    """
    row = col("row")
    if text is not None:
        joined_df = joined_df.withColumn("new_text", text)
        row = row.withField("text", col("new_text"))
        row_schema = joined_df.schema["row"].dataType
        if "n_chars" in row_schema.names:
            n_chars_if_unchanged = when(
                col("new_text").eqNullSafe(col("row.text")), col("row.n_chars")
            )
            row = row.withField(
                "n_chars",
                n_chars_if_unchanged.otherwise(
                    length("new_text").cast(row_schema["n_chars"].dataType)
                ),
            )
    for name in extra_columns:
        row = row.withField(name, col(name))
    return joined_df.select(row.alias("row")).select("row.*")
