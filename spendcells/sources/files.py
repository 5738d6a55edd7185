"""Folder and marker-file operations on any Hadoop-compatible file system."""

from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


@lru_cache(maxsize=1)
def _get_hadoop_handles(sc: SparkContext):
    return getattr(sc._jvm, "org.apache.hadoop.fs.Path"), sc._jsc.hadoopConfiguration()


def generate_unique_name(prefix: str) -> str:
    """Generate a file or folder name with a random suffix, to avoid collisions between runs."""
    return f"{prefix}-{uuid4().hex[:16]}"


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Qualify a relative path so that the catalog and other processes resolve it to the same location."""
    fs, hadoop_path = _resolve_path(spark, path)
    is_relative = not (hadoop_path.isAbsolute() or hadoop_path.toUri().getScheme())
    return (fs.makeQualified(hadoop_path) if is_relative else hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary folder in ``parent`` that is deleted when the Spark application exits."""
    path = f"{parent}/{generate_unique_name('temporary')}"
    make_folder(spark, path)
    fs, hadoop_path = _resolve_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary folder in ``parent`` that is deleted when the context exits."""
    path = make_temporary_folder(spark, parent)
    try:
        yield path
    finally:
        remove_owned_folder(spark, path)


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder that the caller created in this run and named with ``generate_unique_name``."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in the folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_last_file_number(spark: SparkSession, folder: str) -> int:
    """Return the highest number among files named consecutively from 1, or 0 if there are none.

    Uses binary search to avoid listing the folder.
    """

    def is_missing(number: int) -> bool:
        return not exists(spark, f"{folder}/{number}")

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match the glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Like ``write_text``, but write to a temporary file and rename it so that readers never see a partial file."""
    temp_path = f"{path.rpartition('/')[0]}/{generate_unique_name('_draft')}"
    write_text(spark, temp_path, text)
    move(spark, temp_path, path)


def write_text_if_absent(spark: SparkSession, path: str, text: str) -> str:
    """Create a small text file if it does not exist, and return the file's contents."""
    if not exists(spark, path):
        write_text_atomic(spark, path, text)
    return read_text(spark, path)


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file. Fails if the file already exists."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small binary file. Fails if the file already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Fails if the target already exists."""
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


@contextmanager
def exclusive(spark: SparkSession, folder: str) -> Iterator[None]:
    """Hold an exclusive lock on the folder, or raise ``FileExistsError`` if another run holds it.

    Each run writes its lock file before checking for others, so two runs can never both proceed. A run
    deletes only its own lock file; one left by a killed run must be removed manually after confirming
    that the run is dead.
    """
    lock_file = generate_unique_name("ticket")
    write_text(spark, f"{folder}/{lock_file}", spark.sparkContext.applicationId)
    try:
        other_locks = [name for name in list_names(spark, folder) if name != lock_file]
        if other_locks:
            raise FileExistsError(
                f"another run holds {folder}/{other_locks[0]}; remove the file if that run is dead"
            )
        yield
    finally:
        fs, hadoop_path = _resolve_path(spark, f"{folder}/{lock_file}")
        fs.delete(hadoop_path, False)
