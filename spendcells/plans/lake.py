"""Table definitions and directory layout for the Bronze, Silver and Gold layers."""

import json
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from hashlib import sha256
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from spendcells.functions.text import serial_range
from spendcells.operators.task_sizes import small_scans
from spendcells.schema import (
    CUSTOMER_MONTH_KEY,
    CUSTOMER_SCHEMA,
    GOLD_SCHEMA,
    INGESTION_METADATA_SCHEMA,
    VALIDATED_SCHEMA,
    TXN_SCHEMA,
)
from spendcells.sources import files
from spendcells.sources.keyed_table import KeyedTable
from spendcells.sources.scratch import get_work_folder
from spendcells.sources.table import Table

# Change set flag column: true for deleted rows and false for inserted rows.
REMOVED = "removed"


class Lake:
    """The Bronze, Silver and Gold tables and the job's folders, under ``root`` or a new scratch folder.

    Overwrites use ``table_format``; reads use the format that each table was written in.
    ``keep_versions`` lets a long-running job clean up old versions that it wrote; see ``KeyedTable``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        table_format: str = "parquet",
        keep_versions: int | None = None,
    ):
        self.spark = spark
        self.root = get_work_folder(spark, root)
        self.table_format = table_format
        self.keep_versions = keep_versions
        self.tables_dir = f"{self.root}/tables"
        self.streamed_bronze_dir = f"{self.tables_dir}/bronze_stream"
        self.raw_dir = f"{self.root}/raw"
        self.export_dir = f"{self.root}/export"
        self.checkpoint_dir = f"{self.root}/checkpoints"
        self.temp_dir = f"{self.root}/temp"

        self.bronze_customers = self.table(
            "bronze_customers", f"{CUSTOMER_SCHEMA}, {INGESTION_METADATA_SCHEMA}"
        )
        self.bronze_transactions = self.table(
            "bronze_transactions", f"{TXN_SCHEMA}, {INGESTION_METADATA_SCHEMA}"
        )
        # Incremental deliveries are stored separately so that a full reload does not overwrite them.
        self.bronze_deliveries = self.table(
            "bronze_deliveries", self.bronze_transactions.schema
        )
        self.silver_customers = self.keyed_table(
            "silver_customers", CUSTOMER_SCHEMA, ["customer_id"]
        )
        # Accepted and rejected transactions are two partitions of this table. They are written in one
        # pass and published by one commit marker, so each ID is always in exactly one of them.
        self.survivors = self.ranged_table(
            "silver", f"{VALIDATED_SCHEMA}, part string", "txn_id", "part"
        )
        self.silver_changes = self.table(
            "silver_changes", f"{VALIDATED_SCHEMA}, part string, {REMOVED} boolean"
        )
        self.gold = self.keyed_table(
            "gold_cells", GOLD_SCHEMA, CUSTOMER_MONTH_KEY, partition_by=["month"]
        )
        self.validation = self.table(
            "validation_gate",
            "check_name string, blocking boolean, observed bigint, status string",
        )

    @classmethod
    def find(cls, spark: SparkSession, root: str) -> "Lake | None":
        """Return the existing lake under ``root``, or None if there is none."""
        lake = cls(spark, root)
        return lake if files.exists(spark, lake.tables_dir) else None

    def table(self, name: str, schema: str, partition_by: Sequence[str] = ()) -> Table:
        """Return a table in this lake that supports overwrites and appends."""
        return Table(
            self.spark,
            f"{self.tables_dir}/{name}",
            schema,
            partition_by,
            self.table_format,
        )

    def keyed_table(
        self, name: str, schema: str, key: Sequence[str], **layout_options
    ) -> KeyedTable:
        """Return a table in this lake that supports upserts by key."""
        storage_options = {
            "format": self.table_format,
            "keep_versions": self.keep_versions,
        }
        return KeyedTable(
            self.spark,
            f"{self.tables_dir}/{name}",
            schema,
            key=key,
            **storage_options,
            **layout_options,
        )

    def ranged_table(
        self, name: str, schema: str, id_column: str, *partition_by: str
    ) -> KeyedTable:
        """Return a keyed table partitioned by ``id_range``. IDs are sequential, so a batch touches few partitions."""
        layout_options = {
            "partition_by": ["id_range", *partition_by],
            "range_of": serial_range,
        }
        return self.keyed_table(
            name, f"{schema}, id_range bigint", [id_column], **layout_options
        )

    def lock(self) -> AbstractContextManager[None]:
        """Return the exclusive write lock that prevents batch jobs from running concurrently."""
        return files.exclusive(self.spark, f"{self.checkpoint_dir}/lock")

    def measure_once(
        self,
        name: str,
        table_df: DataFrame,
        compute_metrics: Callable[[DataFrame], dict],
    ) -> dict[str, Any]:
        """Return the cached result of ``compute_metrics`` for an entire stored table, computing it on a cache miss.

        The cache is keyed by ``name`` and a hash of the table's file paths. Data files are immutable,
        so metrics are reused only for identical data and are recomputed after any write.
        """
        digest = sha256("\n".join(sorted(table_df.inputFiles())).encode()).hexdigest()[
            :32
        ]
        cache_path = f"{self.checkpoint_dir}/measurements/{name}-{digest}.json"
        if not files.exists(self.spark, cache_path):
            with small_scans(self.spark):
                files.write_text_atomic(
                    self.spark, cache_path, json.dumps(compute_metrics(table_df))
                )
        return json.loads(files.read_text(self.spark, cache_path))

    def compact(self) -> list[str]:
        """Compact each partition modified by merges into a single folder, and return the unreferenced folders."""
        keyed_tables = (self.silver_customers, self.survivors, self.gold)
        with self.lock():
            for table in keyed_tables:
                table.consolidate()
            tables = (
                self.bronze_customers,
                self.bronze_transactions,
                self.bronze_deliveries,
                *keyed_tables,
            )
            return [folder for table in tables for folder in table.unused_folders()]
