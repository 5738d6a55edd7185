"""Copy-on-write keyed tables: updates rewrite the affected partitions, so reads are plain scans."""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, input_file_name, lit, xxhash64
from pyspark.sql.types import StructType

from spendcells.operators.joins import fits_broadcast, join_null_safe
from spendcells.operators.key_filter import (
    split_by_bloom_filter,
    semi_join_keys,
    anti_join_keys,
)
from spendcells.operators.task_sizes import small_scans
from spendcells.sources import files
from spendcells.sources.scratch import Materializer, scratch
from spendcells.sources.table import COMPRESSION, Audit, Table, TableVersion

# Inserts add a folder to their partition. A partition is compacted once it has this many folders.
MAX_FOLDERS_PER_PARTITION = 16
# A run is the rows of one range partition within one file. Runs below this row count are shuffled
# together to avoid writing small files.
SMALLEST_RUN = 20_000
# Label for a compaction version, which has the same rows as the previous version.
CONSOLIDATED = "consolidated"

_FILE_COLUMN = "_file"
_IN_RUN_COLUMN = "_in_run"


def with_source_file(scan_df: DataFrame) -> DataFrame:
    """Add a hash of each row's source file to a scan or union of scans, for use by ``KeyedTable.with_runs``."""
    return scan_df.withColumn(_FILE_COLUMN, xxhash64(input_file_name()))


@dataclass(frozen=True, kw_only=True)
class KeyedTable(Table):
    """A table whose first partition column, if any, is derived from its ``key``.

    That column is either part of the key or computed from the first key column by ``range_of``.
    If ``keep_versions`` is set, folders written by this instance are deleted once none of the latest
    ``keep_versions`` versions references them.
    """

    key: Sequence[str]
    range_of: Callable[[Column], Column] | None = None
    keep_versions: int | None = None
    _removable: set[str] = field(default_factory=set, init=False, compare=False)

    def around(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows of the partitions that the keys in ``keys_df`` map to."""
        version = self.version()
        return self._scan(version, self._folders_of(version, keys_df.select(*self.key)))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``keys_df``, reading only the partitions for those keys."""
        return semi_join_keys(self.around(keys_df), keys_df.select(*self.key))

    def with_runs(self, df: DataFrame, store: Materializer) -> DataFrame:
        """Flag rows already clustered by range partition, meaning their file holds many rows of the same range.

        ``df`` must come from ``with_source_file``. Rows that keep the flag and are not shuffled downstream
        are written directly to the table, without a scratch copy. They may be unioned with other rows
        whose flag is null.
        """
        if fits_broadcast(df):
            return df.withColumn(_IN_RUN_COLUMN, lit(False))
        ranged_df = self._ranged(df)
        to_shuffle, clustered = split_by_bloom_filter(
            ranged_df, store(self._short_runs(ranged_df))
        )
        return to_shuffle.withColumn(_IN_RUN_COLUMN, lit(False)).unionByName(
            clustered.withColumn(_IN_RUN_COLUMN, lit(True))
        )

    def replace(
        self, rows: DataFrame, label: str = "", audit: Audit | None = None
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored."""
        version = TableVersion(self.version().number + 1, label, self.format, [])
        return self._rewrite(version, [], None, rows, audit, stored=False)

    def update(
        self,
        delete_keys: DataFrame | None,
        new_rows: DataFrame,
        label: str = "",
        audit: Audit | None = None,
        stored: bool = False,
    ) -> None:
        """Delete the rows matching ``delete_keys`` and insert ``new_rows``.

        Does nothing if the latest version already has this label. The audit receives the whole updated
        table before it is published. Set ``stored`` if ``new_rows`` is a plain file scan, to skip the
        scratch copy.
        """
        version = self.version()
        if label and label == version.label:
            return
        stale_folders = _find_fragmented_partition_folders(
            version, MAX_FOLDERS_PER_PARTITION
        )
        if delete_keys is not None:
            delete_keys = delete_keys.select(*self.key)
            stale_folders = sorted(
                {*stale_folders, *self._folders_of(version, delete_keys)}
            )
        self._swap(
            version._replace(label=label),
            stale_folders,
            delete_keys,
            new_rows,
            audit,
            stored,
        )

    def upsert(
        self, rows: DataFrame, label: str = "", audit: Audit | None = None
    ) -> None:
        """Insert ``rows``, replacing all existing rows with a matching key."""
        with scratch(self.spark) as store:
            rows = store(rows)
            self.update(rows, rows, label, audit, stored=True)

    def append(
        self, rows: DataFrame, label: str = "", audit: Audit | None = None
    ) -> DataFrame:
        """Run an insert-only ``update`` and return the input rows."""
        self.update(None, rows, label, audit)
        return rows

    def consolidate(self) -> dict[str, str]:
        """Compact each partition into one folder and return the paths by partition value.

        These folders are excluded from ``keep_versions`` cleanup.
        """
        version = self.version()
        if stale_folders := _find_fragmented_partition_folders(version, 2):
            self._swap(
                version._replace(label=CONSOLIDATED),
                stale_folders,
                None,
                self._scan(version, []),
                None,
                stored=True,
            )
        self._removable.difference_update(folders := self.folders())
        return {
            _parse_partition_value(folder): f"{self.path}/{folder}"
            for folder in folders
        }

    def _swap(
        self,
        version: TableVersion,
        stale_folders: Sequence[str],
        delete_keys: DataFrame | None,
        new_rows: DataFrame,
        audit: Audit | None,
        stored: bool,
    ) -> None:
        unchanged_folders = sorted(set(version.folders).difference(stale_folders))
        self._rewrite(
            version._replace(number=version.number + 1, folders=unchanged_folders),
            stale_folders,
            delete_keys,
            new_rows,
            audit,
            stored,
        )
        if self.keep_versions:
            folders_per_version = [
                self.version(number).folders
                for number in range(version.number + 1, 0, -1)[: self.keep_versions]
            ]
            self._removable.update(
                set(folders_per_version[0]).difference(unchanged_folders)
            )
            for folder in self._removable.difference(*folders_per_version):
                files.remove_owned_folder(self.spark, f"{self.path}/{folder}")
                self._removable.remove(folder)

    def _rewrite(
        self,
        version: TableVersion,
        stale_folders: Sequence[str],
        delete_keys: DataFrame | None,
        new_rows: DataFrame,
        audit: Audit | None,
        stored: bool,
    ) -> DataFrame:
        """Rewrite ``stale_folders`` without ``delete_keys``, add ``new_rows``, and publish the version."""
        existing_rows = self._scan(version, stale_folders)
        schema = StructType.fromDDL(self.schema)
        if not self.range_of:
            retained_rows = (
                existing_rows
                if delete_keys is None
                else anti_join_keys(existing_rows, delete_keys)
            )
            return self._publish(
                version, retained_rows.unionByName(new_rows.to(schema)), audit
            )
        with small_scans(self.spark), scratch(self.spark, COMPRESSION) as store:
            existing_to_shuffle, existing_clustered = self._strays_and_runs(
                existing_rows, delete_keys
            )
            if _IN_RUN_COLUMN in new_rows.columns:
                is_clustered = col(_IN_RUN_COLUMN).eqNullSafe(True)
                new_to_shuffle, new_clustered = self._ranged(
                    new_rows.where(~is_clustered)
                ).to(schema), new_rows.where(is_clustered).to(schema)
            else:
                new_rows = self._ranged(new_rows).to(schema)
                new_to_shuffle, new_clustered = self._strays_and_runs(
                    new_rows if stored else store(new_rows), None
                )
            # Every task holds a few keys of every range, so rebalance to avoid one small file per task and partition.
            rebalanced_df = existing_to_shuffle.unionByName(new_to_shuffle).hint(
                "rebalance", self.partition_by[0]
            )
            return self._publish(
                version,
                rebalanced_df.unionByName(existing_clustered).unionByName(
                    new_clustered
                ),
                audit,
            )

    def _strays_and_runs(
        self, stored: DataFrame, delete_keys: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        """Split the rows not matching ``delete_keys`` into those to shuffle and those already clustered by range."""
        to_shuffle, clustered = stored, stored.limit(0)
        if not fits_broadcast(stored) and stored.inputFiles():
            with_file_df = stored.withColumn(
                _FILE_COLUMN, xxhash64("_metadata.file_path")
            )
            short_runs = self._short_runs(with_file_df)
            key_sets = (
                [short_runs] if delete_keys is None else [short_runs, delete_keys]
            )
            to_shuffle, clustered = (
                rows.drop(_FILE_COLUMN)
                for rows in split_by_bloom_filter(with_file_df, *key_sets)
            )
        return (
            to_shuffle
            if delete_keys is None
            else join_null_safe(to_shuffle, delete_keys, self.key, "left_anti")
        ), clustered

    def _short_runs(self, df: DataFrame) -> DataFrame:
        run_sizes = df.groupBy(_FILE_COLUMN, self.partition_by[0]).count()
        return run_sizes.where(col("count") < SMALLEST_RUN).drop("count")

    def _ranged(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn(self.partition_by[0], self.range_of(rows[self.key[0]]))
            if self.range_of
            else rows
        )

    def _folders_of(self, version: TableVersion, keys_df: DataFrame) -> list[str]:
        if not self.partition_by or not version.folders:
            return version.folders
        partition_values = {
            str(value)
            for (value,) in self._ranged(keys_df)
            .select(self.partition_by[0])
            .distinct()
            .collect()
        }
        return [
            folder
            for folder in version.folders
            if _parse_partition_value(folder) in partition_values
        ]


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.partition("/")[2].partition("=")[2])


def _find_fragmented_partition_folders(
    version: TableVersion, min_folders: int
) -> list[str]:
    """Return the folders of every partition that has at least ``min_folders`` folders."""
    folder_counts = Counter(map(_parse_partition_value, version.folders))
    return [
        folder
        for folder in version.folders
        if folder_counts[_parse_partition_value(folder)] >= min_folders
    ]
