"""CSV export of Gold. Row counts are reconciled before and after the write, and only then is it published."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from spendcells.operators.checks import require_equal
from spendcells.operators.parallel import run_in_parallel
from spendcells.operators.task_sizes import small_scans
from spendcells.plans.cell_codes import CODED_KEY, coded
from spendcells.plans.gold import build_gold, with_month
from spendcells.plans.lake import Lake
from spendcells.plans.silver import create_lake_with_silver, read_silver
from spendcells.schema import GOLD_SCHEMA
from spendcells.sources import files
from spendcells.sources.csv_files import publish_folder, read_csv, write_csv

SINGLE_FILE_NAME = "GOLD_CUSTOMER_CATEGORY_MONTH.csv"

log = logging.getLogger(__name__)


def export_gold(lake: Lake, single_file: bool = False) -> DataFrame:
    """Overwrite the lake's export with the stored Gold table, and return the rows read back from it."""
    spark, gold_df = lake.spark, lake.gold.read()
    silver_keys_df = coded(with_month(read_silver(lake))).select(*CODED_KEY).distinct()
    with small_scans(spark):
        row_count, expected_count = run_in_parallel(
            spark, gold_df.count, silver_keys_df.count
        )
    require_equal(
        "refusing to export", {"gold_rows": row_count}, {"gold_rows": expected_count}
    )

    staging_dir = f"{lake.temp_dir}/{files.generate_unique_name('export')}"
    write_stats = (
        _write_single_file(gold_df, staging_dir, row_count)
        if single_file
        else write_csv(gold_df, staging_dir)
    )
    staged_count = read_csv(
        spark, staging_dir, GOLD_SCHEMA, write_stats["multiline"]
    ).count()
    require_equal(
        "export", {"rows_read_back": staged_count}, {"rows_read_back": row_count}
    )

    staged_files = [
        name for name in files.list_names(spark, staging_dir) if name.endswith(".csv")
    ]
    _write_multiline_flag(lake, True)
    publish_folder(spark, staging_dir, lake.export_dir)
    _write_multiline_flag(lake, write_stats["multiline"])
    require_equal(
        "export",
        {"folder": files.list_names(spark, lake.export_dir)},
        {"folder": staged_files},
    )
    return read_export(lake)


def read_export(lake: Lake) -> DataFrame:
    """Read the lake's CSV export. Files are splittable across tasks unless a value contains a line break."""
    flag_dir = f"{lake.checkpoint_dir}/export_line_breaks"
    latest_version = files.find_last_file_number(lake.spark, flag_dir)
    multiline = not latest_version or json.loads(
        files.read_text(lake.spark, f"{flag_dir}/{latest_version}")
    )
    return read_csv(lake.spark, lake.export_dir, GOLD_SCHEMA, multiline)


def gold_export(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Build Gold, export it as CSV, and return the rows read back from the export."""
    lake = create_lake_with_silver(spark, data_dir, root)
    build_gold(lake)
    return export_gold(lake, single_file)


def _write_multiline_flag(lake: Lake, multiline: bool) -> None:
    """Record whether the export must be read in multiline mode.

    Multiline mode is safe for any export, so the flag is set to true while an export is being replaced.
    """
    flag_dir = f"{lake.checkpoint_dir}/export_line_breaks"
    files.write_text_atomic(
        lake.spark,
        f"{flag_dir}/{files.find_last_file_number(lake.spark, flag_dir) + 1}",
        json.dumps(multiline),
    )


def _write_single_file(gold_df: DataFrame, folder: str, row_count: int) -> dict:
    log.warning(
        "one task writes all %d rows of a single-file export; several files are faster",
        row_count,
    )
    write_stats = write_csv(gold_df.coalesce(1), folder, rows_per_file=0)
    (part_file,) = files.list_names(gold_df.sparkSession, folder)
    files.move(
        gold_df.sparkSession, f"{folder}/{part_file}", f"{folder}/{SINGLE_FILE_NAME}"
    )
    return write_stats
