"""Publishing of Gold to the warehouse table through a staged CSV export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline

from spendcells.operators.checks import require_equal, require_zero
from spendcells.operators.conform import conform_to_schema, validation_errors
from spendcells.operators.parallel import run_in_parallel
from spendcells.plans.gold import with_warehouse_share
from spendcells.plans.layers import load_gold
from spendcells.schema import GOLD_COLUMNS
from spendcells.sources import files
from spendcells.sources.csv_files import write_csv
from spendcells.sources.scratch import scratch
from spendcells.sources.table import save
from spendcells.warehouse.load import Warehouse
from spendcells.warehouse.stage import Stage
from spendcells.warehouse.target import TARGET_COLUMNS


def publish_gold(gold: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the warehouse table with Gold and return its rows.

    A single invalid value would fail its entire file, so invalid cells are quarantined before export.
    Verifies that a second load adds nothing and that the table's row count matches the export.
    """
    spark = warehouse.spark
    folder = f"{warehouse.root}/stage/{files.generate_unique_name('export')}"
    is_invalid = col("fault").isNotNull()
    with scratch(spark) as store:
        cells = store(with_warehouse_share(gold))
        cells = cells.select(
            *GOLD_COLUMNS,
            inline(array(coalesce(*validation_errors(cells, TARGET_COLUMNS)))),
        )
        export_stats, _ = run_in_parallel(
            spark,
            lambda: write_csv(
                conform_to_schema(cells.where(~is_invalid), TARGET_COLUMNS).select(
                    *GOLD_COLUMNS
                ),
                folder,
            ),
            lambda: save(cells.where(is_invalid), f"{warehouse.root}/refused_cells"),
        )

    stage = Stage.of_folder(spark, folder, export_stats["multiline"])
    warehouse.reload(stage)
    require_zero("second load", **warehouse.load(stage))
    loaded_rows = warehouse.table.read()
    require_equal(
        "warehouse", {"rows": loaded_rows.count()}, {"rows": export_stats["rows"]}
    )
    return loaded_rows.select(*GOLD_COLUMNS)


def warehouse_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export Gold to staged CSV files, load them into a new warehouse, and return the table."""
    return publish_gold(load_gold(spark, data_dir), Warehouse(spark))
