"""Distribute this package to the executors' Python workers."""

import io
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

import spendcells
from spendcells.sources import files
from spendcells.sources.scratch import get_shared_folder

_ARCHIVE_NAME = "spendcells-workers.zip"


@cache
def ship_package(spark: SparkSession) -> None:
    """Make the library importable on the executors, so it only needs to be installed where jobs are submitted."""
    sc = spark.sparkContext
    package_dir = Path(spendcells.__file__).parent
    if not package_dir.is_dir() or any(
        name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    archive_path = f"{files.make_temporary_folder(spark, get_shared_folder(spark))}/{_ARCHIVE_NAME}"
    files.write_bytes(spark, archive_path, buffer.getvalue())
    sc.addPyFile(archive_path)
