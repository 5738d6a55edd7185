"""Versioned tables that follow the write-audit-publish pattern.

Every write is an ordinary Spark write to a new ``write=...`` folder, published by a small commit file.
As a result, a failed audit or a crash leaves the table unchanged, a job can read the table it is
updating, and data files are never overwritten.
"""

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendcells.operators.rows import create_literal_df
from spendcells.operators.task_sizes import SCAN_PARTITION_BYTES, small_scans
from spendcells.sources import files

Audit = Callable[[DataFrame], None]
# Parquet codec. Ids, amounts and hashes are mostly digits, which Spark's default codec compresses poorly.
COMPRESSION = "zstd"


class TableVersion(NamedTuple):
    """A published snapshot of a table. Version numbers start at 1, and the caller supplies the label."""

    number: int
    label: str
    format: str
    folders: list[str]


@dataclass(frozen=True)
class Table:
    """A single-writer table with an explicit schema. It reads as empty until the first write.

    An ``audit`` callback receives the written rows and can raise to prevent them from being published.
    The schema and ``format`` may change with each ``replace``.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()
    format: str = "parquet"

    def create_if_absent(self) -> None:
        """Record the table's schema, or raise ``FileExistsError`` if it was already created with a different one."""
        if (
            stored_schema := files.write_text_if_absent(
                self.spark, f"{self.path}/_schema", self.schema
            )
        ) != self.schema:
            raise FileExistsError(
                f"{self.path} holds a table with other columns: {stored_schema}"
            )

    def require_written(self) -> "Table":
        """Return this table, or raise ``FileNotFoundError`` if it has never been created or written."""
        if not any(
            files.exists(self.spark, f"{self.path}/{name}")
            for name in ("_published", "_schema")
        ):
            raise FileNotFoundError(f"{self.path} has never been written")
        return self

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given version, or the latest by default."""
        number = number or files.find_last_file_number(
            self.spark, f"{self.path}/_published"
        )
        if not number:
            return TableVersion(0, "", self.format, [])
        return TableVersion(
            *json.loads(files.read_text(self.spark, self._record(number)))
        )

    def labels(self) -> set[str]:
        """Return the labels of the latest version and of any subsequent appends."""
        version = self.version()
        return {version.label, *self._appends(version)} - {""}

    def folders(self) -> list[str]:
        """Return the folders that hold the current rows, relative to the table path."""
        version = self.version()
        return [*version.folders, *self._appends(version).values()]

    def read(self, labels: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot, or only the appends with these ``labels``. Later writes don't affect the result."""
        version = self.version()
        if labels is None:
            return self._scan(
                version, [*version.folders, *self._appends(version).values()]
            )
        return self._scan(
            version, [self._appends(version, label)[label] for label in labels]
        )

    def replace(
        self, rows: DataFrame, label: str = "", audit: Audit | None = None
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored."""
        return self._publish(
            TableVersion(self.version().number + 1, label, self.format, []), rows, audit
        )

    def append(
        self, rows: DataFrame, label: str = "", audit: Audit | None = None
    ) -> DataFrame:
        """Append ``rows`` and return them as stored. Idempotent per label until the next ``replace``."""
        version = self.version()
        label = validate_label(label or files.generate_unique_name("rows"))
        if not version.number:
            # Commit an empty first version to record the file format of the appends.
            version = version._replace(number=1)
            files.write_text_atomic(self.spark, self._record(1), json.dumps(version))
        if not (folder := self._appends(version, label).get(label)):
            folder = self._write(rows, version)
            if audit:
                audit(self._scan(version, [folder]))
            self._mark(
                version, f"{self._record(version.number)}-appends/{label}/{folder}"
            )
        return self._scan(version, [folder])

    def unused_folders(self) -> list[str]:
        """Return the folders that the current snapshot doesn't reference: replaced data and unpublished writes."""
        active_folders = set(self.folders())
        write_folders = [
            name
            for name in files.list_names(self.spark, self.path)
            if name[0] != "_" and name not in active_folders
        ]
        return [
            f"{self.path}/{folder}"
            for write_folder in write_folders
            for folder in self._parts(write_folder)
            if folder not in active_folders
        ]

    def _publish(
        self, version: TableVersion, rows: DataFrame, audit: Audit | None
    ) -> DataFrame:
        version = version._replace(
            folders=[*version.folders, *self._parts(self._write(rows, version))]
        )
        stored_df = self._scan(version, version.folders)
        if audit:
            audit(stored_df)
        self._mark(
            version._replace(number=version.number - 1),
            self._record(version.number),
            json.dumps(version),
        )
        return stored_df

    def _mark(self, expected_version: TableVersion, path: str, text: str = "") -> None:
        if files.exists(self.spark, self._record(expected_version.number + 1)):
            raise FileExistsError(
                f"another run wrote to {self.path} meanwhile; this write is not published"
            )
        files.write_text_atomic(self.spark, path, text)

    def _write(self, rows: DataFrame, version: TableVersion) -> str:
        folder = f"write={files.generate_unique_name(f'v{version.number}')}"
        writer = rows.to(StructType.fromDDL(self.schema)).write
        # A row group is read by a single task, so larger ones would defeat ``small_scans`` downstream.
        options = (
            {"compression": COMPRESSION, "parquet.block.size": SCAN_PARTITION_BYTES}
            if version.format == "parquet"
            else {}
        )
        with small_scans(self.spark):
            writer.save(
                f"{self.path}/{folder}",
                version.format,
                partitionBy=list(self.partition_by),
                **options,
            )
        return folder

    def _scan(self, version: TableVersion, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], self.schema)
        paths = [f"{self.path}/{folder}" for folder in folders]
        stored_df = self.spark.read.load(
            paths, version.format, self.schema, basePath=self.path
        )
        return stored_df.select(*StructType.fromDDL(self.schema).names)

    def _parts(self, folder: str) -> list[str]:
        if not self.partition_by:
            return [folder]
        return [
            f"{folder}/{name}"
            for name in files.list_names(self.spark, f"{self.path}/{folder}")
            if "=" in name
        ]

    def _appends(self, version: TableVersion, label: str = "*") -> dict[str, str]:
        """Map each append's label to its folder, optionally filtering to a single label."""
        markers = files.glob(
            self.spark, f"{self._record(version.number)}-appends/{label}/write=*"
        )
        return dict(marker.split("/")[-2:] for marker in markers)

    def _record(self, number: int) -> str:
        return f"{self.path}/_published/{number}"


def validate_label(label: str) -> str:
    """Return the label, or raise ``ValueError`` if it is not safe to use as a file name."""
    if not re.fullmatch(r"\w[\w.-]*", label, re.ASCII):
        raise ValueError(
            f"the label {label!r} may hold only letters, digits, '_' and inner '.' and '-'"
        )
    return label


def save(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Save the DataFrame as the table at ``path``, replacing any existing contents, and return it as stored."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
    return Table(df.sparkSession, path, schema, partition_by).replace(df)
