"""Lossless CSV I/O: read files, write to a staging folder, and publish the completed output."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    lead,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    trim,
    url_decode,
)

from spendcells.functions.delimited import split_fields
from spendcells.functions.text import empty_to_null
from spendcells.sources import files
from spendcells.sources.scratch import Materializer, materialize

# Standard CSV with a header: embedded quotes are doubled, and leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# A multiline CSV file is not splittable and is read by a single task, so cap the rows per output file.
ROWS_PER_FILE = 2_000_000


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    multiline: bool = False,
    malformed: str | None = None,
) -> DataFrame:
    """Read CSV by column position with an explicit schema, skipping each file's header.

    ``multiline`` allows line breaks inside quoted values, but makes files non-splittable.
    ``malformed`` names an extra corrupt-record column for the raw text of lines with the wrong field count.
    """
    reader = spark.read.options(**CSV_OPTIONS, multiLine=multiline)
    if malformed:
        reader = reader.option("columnNameOfCorruptRecord", malformed).option(
            "columnPruning", False
        )
        schema = f"{schema}, {malformed} string"
    return reader.schema(schema).csv(path)


def source_file_name() -> Column:
    """Return each row's source ``file_name``, decoded from the URI-escaped form that Spark reports."""
    return url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
        "file_name"
    )


def read_lines(
    spark: SparkSession,
    path: str,
    multiline: bool = False,
    file_filter: Column | None = None,
    file_id: Column | None = None,
    store: Materializer = materialize,
) -> DataFrame:
    """Read a file or folder as rows of ``file_name``, 1-based ``line_no`` and ``line_text``.

    Large files are still read in parallel blocks. Each task numbers its own lines, and only the
    per-block line counts need a running total. With ``multiline``, the lines that a quoted value spans
    are merged into one record with the first line's number. ``file_filter`` selects files by their
    ``_metadata``, and ``file_id`` is a column that identifies files in place of ``file_name``.
    """
    text_df = spark.read.text(path, lineSep="\n" if multiline else None).where(
        lit(True) if file_filter is None else file_filter
    )
    file_id = source_file_name() if file_id is None else file_id
    row_id = monotonically_increasing_id().alias("slot")
    lines = store(
        text_df.select(file_id, "_metadata.file_block_start", "value", row_id)
    )
    file_col = lines.columns[0]
    last_line_no = F.sum(count("*")).over(
        Window.partitionBy(file_col).orderBy("file_block_start")
    )
    block_offsets = lines.groupBy(file_col, "file_block_start").agg(
        (last_line_no - F.max("slot")).alias("shift")
    )
    numbered_lines = lines.join(block_offsets, [file_col, "file_block_start"]).select(
        file_col,
        (col("slot") + col("shift")).alias("line_no"),
        col("value").alias("line_text"),
    )
    return (
        _merge_multiline_records(numbered_lines, file_col)
        if multiline
        else numbered_lines
    )


def _merge_multiline_records(lines: DataFrame, file_col: str) -> DataFrame:
    """Merge the lines that a quoted value spans into a single record.

    Lines with an odd number of quotes alternately open and close a value, so the window sorts only those few.
    """
    file_window = Window.partitionBy(file_col).orderBy("line_no")
    odd_quote_lines = lines.where(regexp_count("line_text", lit('"')) % 2 == 1).select(
        file_col,
        "line_no",
        lead("line_no").over(file_window).alias("last"),
        row_number().over(file_window).alias("turn"),
    )
    spans = odd_quote_lines.where(
        (col("turn") % 2 == 1) & col("last").isNotNull()
    ).withColumnRenamed("line_no", "first")
    span_lines = spans.select(
        file_col, "first", explode(sequence("first", "last")).alias("line_no")
    )
    ordered_texts = sort_array(collect_list(struct("line_no", "line_text")))[
        "line_text"
    ]
    merged_records = (
        lines.join(span_lines, [file_col, "line_no"])
        .groupBy(file_col, "first")
        .agg(array_join(ordered_texts, "\n"))
    )
    records = lines.join(span_lines, [file_col, "line_no"], "left_anti").unionAll(
        merged_records
    )
    return records.withColumn("line_text", regexp_replace("line_text", r"\r\z", ""))


def write_csv(
    df: DataFrame,
    folder: str,
    extra_metrics: Mapping[str, Column] | None = None,
    rows_per_file: int = ROWS_PER_FILE,
    gzip: bool = False,
) -> dict[str, Any]:
    """Write the DataFrame as CSV to a new folder and return the metrics observed during the write.

    The metrics are the row count (``rows``), whether the output must be read as ``multiline``, and
    any ``extra_metrics``. Set ``rows_per_file`` to 0 for no limit.
    """
    row_text = concat_ws("", *[name for name, dtype in df.dtypes if dtype == "string"])
    metrics = {
        "rows": count("*"),
        "multiline": count_if(row_text.contains("\n") | row_text.contains("\r")) > 0,
        **(extra_metrics or {}),
    }
    observation = Observation()
    observed_df = df.observe(
        observation, *[metric.alias(name) for name, metric in metrics.items()]
    )
    (
        observed_df.write.options(
            **CSV_OPTIONS, lineSep="\n", emptyValue="", maxRecordsPerFile=rows_per_file
        )
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
        .csv(folder, compression="gzip" if gzip else None)
    )
    return observation.get


def publish_folder(
    spark: SparkSession,
    staging_path: str,
    target_path: str,
    extensions: tuple[str, ...] = (".csv",),
) -> None:
    """Replace ``target_path`` with a completed staging folder of CSV files.

    An existing target is backed up next to ``staging_path``. To protect unrelated data, raises
    ``FileExistsError`` if the target contains anything other than files with these ``extensions``
    and ``_``-prefixed metadata such as the manifest.
    """
    unexpected_files = [
        name
        for name in files.list_names(spark, target_path)
        if not name.endswith(extensions) and name[0] != "_"
    ]
    if unexpected_files:
        raise FileExistsError(
            f"{target_path} holds other files than CSV: {', '.join(unexpected_files)}"
        )
    if files.exists(spark, target_path):
        files.move(spark, target_path, f"{staging_path}-predecessor")
    files.move(spark, staging_path, target_path)


def is_data_line() -> Column:
    """Return a predicate that excludes header lines and blank lines."""
    return (col("line_no") != 1) & (trim("line_text") != "")


def with_parsed_fields(
    lines: DataFrame, columns: Sequence[str], line_col: str = "line_text"
) -> DataFrame:
    """Parse each line into string ``columns`` by position, and flag a wrong field count as ``malformed``.

    Empty and missing fields become null, and extra fields are dropped.
    """
    # Wrap the split in a generator so it is evaluated once; a downstream filter would otherwise repeat it.
    split_df = lines.withColumn("_fields", explode(array(split_fields(col(line_col)))))
    field_exprs = {
        name: empty_to_null(get("_fields", index)) for index, name in enumerate(columns)
    }
    return split_df.withColumns(
        {**field_exprs, "malformed": size("_fields") != len(columns)}
    ).drop("_fields")
