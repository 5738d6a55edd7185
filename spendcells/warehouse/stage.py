"""Parsing, validation and load decisions for staged CSV files."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    inline,
    lit,
    regexp_extract,
    timestamp_seconds,
    when,
    xxhash64,
)

from spendcells.functions.dates import epoch_seconds, to_utc_ntz
from spendcells.functions.numbers import null_to_zero
from spendcells.functions.text import row_hash
from spendcells.operators.checks import measure, require_zero
from spendcells.operators.conform import (
    conform_to_schema,
    error_struct,
    validation_errors,
)
from spendcells.operators.dedupe import first_per_key
from spendcells.operators.joins import join_skewed
from spendcells.operators.rows import create_literal_df
from spendcells.schema import GOLD_COLUMNS
from spendcells.sources.csv_files import (
    read_lines,
    source_file_name,
    with_parsed_fields,
)
from spendcells.sources.inputs import INPUT_SCHEMAS, read_input
from spendcells.sources.scratch import Materializer, materialize
from spendcells.warehouse.target import TABLE_NAME, TARGET_COLUMNS

# Two uploads are the same file only if both name and checksum match.
FILE_IDENTITY_COLUMNS = ("file_name", "file_checksum")
UPLOAD_ORDER = ("uploaded_at", "upload_id")

# Captures the UUID shared by all part files of one Spark write.
_EXPORT_NAME_PATTERN = r"^part-\d+-([0-9a-f-]{36})[-.]c\d+\."


class ClassifiedUploads(NamedTuple):
    """The load decision for every upload, and the parsed lines of the new uploads."""

    decisions: DataFrame
    parsed: DataFrame

    def loadable(self) -> DataFrame:
        """Return the uploads to load into the table."""
        return self.decisions.where(col("decision") == "loaded")

    def rows(self, *upload_columns: str) -> DataFrame:
        """Return the rows to load, with ``upload_id`` and the requested ``upload_columns``."""
        return join_lines_to_uploads(
            self.parsed, self.loadable().select("upload_id", *upload_columns)
        )


@dataclass(frozen=True)
class Stage:
    """A set of files staged for loading.

    ``uploads`` has one row per file: upload_id, file_name, file_checksum, uploaded_at, and an
    export_id shared by all files of the same export. ``read_lines`` returns numbered lines
    (upload_id, line_no, line_text) and may prune those outside the given bounds.
    Line 1 is always treated as a header.
    """

    uploads: DataFrame
    read_lines: Callable[[Mapping, Materializer], DataFrame]

    @classmethod
    def of_lines(cls, uploads: DataFrame, lines: DataFrame) -> "Stage":
        """Create a stage from DataFrames of uploads and their numbered lines."""
        return cls(
            uploads.withColumn("export_id", col("upload_id")),
            lambda bounds, _store: lines.where(
                col("upload_id").between(bounds["first_id"], bounds["last_id"])
            ),
        )

    @classmethod
    def of_inputs(cls, spark: SparkSession, data_dir: str) -> "Stage":
        """Create a stage from the input tables."""
        return cls.of_lines(
            read_input(spark, data_dir, "stage_uploads"),
            read_input(spark, data_dir, "stage_lines"),
        )

    @classmethod
    def of_folder(
        cls,
        spark: SparkSession,
        folder: str,
        multiline: bool = False,
        known_uploads: DataFrame | None = None,
    ) -> "Stage":
        """Create a stage from a folder of CSV files. ``multiline`` allows line breaks inside quoted values.

        A file's checksum is the sum of its line hashes, so it can be computed in parallel for any file
        size and is unaffected by touching the file or reordering its lines. Files with an unchanged
        name, size and modification time reuse their checksum from ``known_uploads``.
        """
        upload_id = xxhash64(
            "_metadata.file_name",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        )
        listing = spark.read.format("binaryFile").load(folder)
        listing = listing.select(
            upload_id.alias("upload_id"), source_file_name(), "modificationTime"
        )
        export_uuid = regexp_extract("file_name", _EXPORT_NAME_PATTERN, 1)
        export_id = when(export_uuid != "", xxhash64(export_uuid)).otherwise(
            col("upload_id")
        )
        uploaded_at = to_utc_ntz(
            F.min("modificationTime").over(Window.partitionBy(export_id))
        )
        listing = listing.withColumns(
            {"export_id": export_id, "uploaded_at": uploaded_at}
        ).drop("modificationTime")
        if known_uploads is None:
            known_uploads = create_literal_df(spark, [], INPUT_SCHEMAS["stage_uploads"])
        # Materialize the small listing; otherwise Spark estimates it to be as large as the files themselves.
        uploads = materialize(
            listing.join(
                known_uploads.select("upload_id", "file_checksum").distinct(),
                "upload_id",
                "left",
            )
        )

        if (
            unhashed := _compute_upload_bounds(
                uploads.where(col("file_checksum").isNull())
            )
        )["uploads"]:
            hash_sum = (
                F.sum(xxhash64("value").cast("decimal(20,0)"))
                .cast("string")
                .alias("hashes")
            )
            by_upload = (
                spark.read.text(folder)
                .where(_modified_since(unhashed))
                .groupBy(upload_id.alias("upload_id"))
            )
            checksum = coalesce("file_checksum", "hashes", lit("0"))
            hashed = uploads.join(
                by_upload.agg(hash_sum), "upload_id", "left"
            ).withColumn("file_checksum", checksum)
            uploads = materialize(hashed.drop("hashes"))

        def read_staged_lines(bounds: Mapping, store: Materializer) -> DataFrame:
            lines = read_lines(
                spark,
                folder,
                multiline,
                _modified_since(bounds),
                upload_id.alias("upload_id"),
                store,
            )
            # A file modified or deleted since it was listed must not be logged as loaded.
            current_ids = (
                spark.read.format("binaryFile")
                .load(folder)
                .select(upload_id.alias("upload_id"))
            )
            require_zero(
                "stage",
                files_changed_meanwhile=uploads.join(
                    current_ids, "upload_id", "left_anti"
                ).count(),
            )
            return lines

        return cls(uploads, read_staged_lines)

    def where(self, condition: Column) -> "Stage":
        """Return a stage with only the uploads that match the condition."""
        return Stage(self.uploads.where(condition), self.read_lines)

    def parse(self, uploads: DataFrame, store: Materializer) -> DataFrame:
        """Parse only the given materialized uploads, returning typed data lines with their first validation error."""
        if not (bounds := _compute_upload_bounds(uploads))["uploads"]:
            return parse_lines(
                create_literal_df(
                    uploads.sparkSession, [], INPUT_SCHEMAS["stage_lines"]
                )
            )
        lines = join_skewed(
            self.read_lines(bounds, store),
            uploads.select("upload_id"),
            "upload_id",
            "left_semi",
        )
        return store(parse_lines(lines))

    def examine(
        self,
        log: DataFrame,
        table_name: str = TABLE_NAME,
        store: Materializer = materialize,
    ) -> ClassifiedUploads:
        """Assign each upload the first ``decision`` that applies.

        'already_loaded': the log records a successful load of the file into the table. 'repeat': the
        file duplicates an earlier upload. 'failed': it has an invalid line. Otherwise 'loaded'.
        """
        file_id = row_hash(FILE_IDENTITY_COLUMNS, unambiguous=True).alias("file_id")
        # Logged loads have a null upload time, so they sort before every upload of the same file.
        loaded_files = get_successful_loads(log, table_name).select(file_id)
        candidates = self.uploads.select(file_id, *UPLOAD_ORDER).unionByName(
            loaded_files, allowMissingColumns=True
        )
        new_files = store(
            first_per_key(candidates, ["file_id"], UPLOAD_ORDER).dropna(
                subset="upload_id"
            )
        )
        parsed = self.parse(new_files, store)
        validated = validate_uploads(
            new_files.drop("uploaded_at"), parsed
        ).withColumnRenamed("upload_id", "first_upload")
        is_first = col("upload_id") == col("first_upload")
        decision = (
            when(col("first_upload").isNull(), "already_loaded")
            .when(~is_first, "repeat")
            .when(col("faulty"), "failed")
            .otherwise("loaded")
        )
        decisions = join_skewed(
            self.uploads.select("*", file_id), validated, "file_id", "left"
        ).select(
            *self.uploads.columns,
            decision.alias("decision"),
            null_to_zero(when(is_first & ~col("faulty"), col("data_lines"))).alias(
                "rows_loaded"
            ),
            null_to_zero(when(is_first, col("data_lines"))).alias("rows_parsed"),
            when(is_first, col("first_bad_line")).alias("first_bad_line"),
        )
        return ClassifiedUploads(decisions, parsed)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines into the warehouse schema, with the ``column_name`` and ``fault`` of the first invalid field."""
    fields = with_parsed_fields(lines.where(col("line_no") != 1), GOLD_COLUMNS)
    first_error = coalesce(
        when(col("malformed"), error_struct(None, "field_count")),
        *validation_errors(fields, TARGET_COLUMNS),
    )
    return conform_to_schema(
        fields.select(
            "upload_id", "line_no", *GOLD_COLUMNS, inline(array(first_error))
        ),
        TARGET_COLUMNS,
    )


def validate_uploads(uploads: DataFrame, parsed: DataFrame) -> DataFrame:
    """Add each upload's ``data_lines`` count, ``first_bad_line`` and ``faulty`` flag."""
    first_bad_line = F.min(when(col("fault").isNotNull(), col("line_no")))
    stats = parsed.groupBy("upload_id").agg(
        count("*").alias("data_lines"), first_bad_line.alias("first_bad_line")
    )
    with_stats = uploads.join(stats, "upload_id", "left").fillna(0, ["data_lines"])
    return with_stats.withColumn("faulty", col("first_bad_line").isNotNull())


def join_lines_to_uploads(parsed: DataFrame, uploads: DataFrame) -> DataFrame:
    """The parsed lines of the given uploads, with the uploads' other columns."""
    return join_skewed(parsed, uploads, "upload_id").select(
        *uploads.columns, "line_no", *GOLD_COLUMNS
    )


def get_successful_loads(log: DataFrame, table_name: str) -> DataFrame:
    """Return the log entries for files successfully loaded into the table."""
    return log.where((col("status") == "LOADED") & (col("table_name") == table_name))


def classify_input_uploads(spark: SparkSession, data_dir: str) -> ClassifiedUploads:
    """Classify the input stage's uploads as a dry run, without writing to a warehouse."""
    decisions, parsed = Stage.of_inputs(spark, data_dir).examine(
        read_input(spark, data_dir, "load_log")
    )
    return ClassifiedUploads(materialize(decisions), parsed)


def stage_line_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate staged lines against the warehouse's file format and schema, reporting each bad line's first error."""
    parsed = parse_lines(read_input(spark, data_dir, "stage_lines"))
    return parsed.dropna(subset="fault").select(
        "upload_id", "line_no", "column_name", "fault"
    )


def stage_load_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether each staged upload is loaded, skipped as a duplicate, or rejected."""
    decisions = classify_input_uploads(spark, data_dir).decisions
    return decisions.select(
        "upload_id", "file_name", "decision", "rows_loaded", "first_bad_line"
    )


def _compute_upload_bounds(uploads: DataFrame) -> dict:
    since = floor(F.min(epoch_seconds(col("uploaded_at"))))
    return measure(
        uploads,
        uploads=count("*"),
        first_id=F.min("upload_id"),
        last_id=F.max("upload_id"),
        since=since,
    )


def _modified_since(bounds: Mapping) -> Column:
    """Build a modification-time filter. Spark pushes it down to the file listing, so older files are never opened."""
    return col("_metadata.file_modification_time") >= timestamp_seconds(
        lit(bounds["since"])
    )
