"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from spendcells.sources import files

# Writes a DataFrame to storage once and returns a DataFrame that reads the copy.
Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """This library's place in ``spark.checkpoint.dir``. Only a single machine may leave that unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = _get_local_temp_folder()
    return f"{folder.rstrip('/')}/spendcells"


def get_work_folder(spark: SparkSession, root: str | None = None) -> str:
    """Return a job's output folder: ``root`` if given, otherwise a new unique path in the shared folder."""
    return (
        files.to_absolute_path(spark, root)
        if root
        else f"{get_shared_folder(spark)}/{files.generate_unique_name('run')}"
    )


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, for data that is reused or must not change.

    Unlike a cache, the copy survives executor loss, truncates the lineage and has a known size. It
    lasts until the application exits, so use it for DataFrames that a returned result depends on. Use
    ``scratch`` for other intermediates.
    """
    folder = files.make_temporary_folder(
        df.sparkSession, get_shared_folder(df.sparkSession)
    )
    return _written(df, f"{folder}/rows", compression)


@contextmanager
def scratch(
    spark: SparkSession,
    compression: str | None = None,
    dictionary_encoding: bool = True,
) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose copies are deleted when the context exits.

    The shuffle files used to compute a copy are released as soon as it is written. High-cardinality
    data, such as hashes, is written faster with ``dictionary_encoding`` disabled.
    """
    options = {} if dictionary_encoding else {"parquet.enable.dictionary": "false"}
    with files.temporary_folder(spark, get_shared_folder(spark)) as folder:

        def store(df: DataFrame) -> DataFrame:
            previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
            try:
                return _written(
                    df,
                    f"{folder}/{files.generate_unique_name('rows')}",
                    compression,
                    **options,
                )
            finally:
                # If cleanup was already enabled, the user or another thread set it, so don't touch it.
                if previous_setting != "true":
                    spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)

        yield store


def _written(
    df: DataFrame, path: str, compression: str | None = None, **options: str
) -> DataFrame:
    df.write.options(**options).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="spendcells-")
