"""Register the lake's tables in the catalog so that they can be queried by name in Spark SQL."""

from collections.abc import Mapping
from threading import Lock

from pyspark.sql.types import StructType

from spendcells.plans.bronze import read_streamed_bronze
from spendcells.plans.lake import Lake
from spendcells.plans.silver import ACCEPTED_PART, REJECTED_PART
from spendcells.schema import GOLD_COLUMNS, VALIDATED_SCHEMA, SILVER_COLUMNS
from spendcells.sources.table import Table

_REJECT_COLUMNS = (
    "txn_id, customer_id, txn_date, merchant_id, merchant_category_raw AS merchant_category, "
    "amount_raw AS amount, reason"
)
# Registering a table takes several statements, so serialize jobs that share a process and a namespace.
_REGISTRATION_LOCK = Lock()


def create_namespace(lake: Lake, namespace: str) -> None:
    """Create the namespace if it does not exist. Spark rejects names that are not valid identifiers."""
    lake.spark.sql(
        "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
        {"name": namespace, "folder": lake.tables_dir},
    )


def register_tables(lake: Lake, namespace: str) -> None:
    """Register a table or view for each output's current data, schema and format. Call again after further writes."""
    with _REGISTRATION_LOCK:
        create_namespace(lake, namespace)
        _register_outputs(lake, namespace)


def _register_outputs(lake: Lake, namespace: str) -> None:
    def create_view(name: str, query: str) -> None:
        lake.spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {query}")

    lake.silver_customers.consolidate()
    unpartitioned_tables = {
        "bronze_customers": lake.bronze_customers,
        "silver_customers": lake.silver_customers,
        "validation_gate": lake.validation,
    }
    for name, table in unpartitioned_tables.items():
        for folder in table.folders():
            register_external_table(
                table, f"{namespace}.{name}", f"{table.path}/{folder}"
            )

    register_external_table(
        lake.gold, f"{namespace}.gold_cells_stored", lake.gold.consolidate()
    )
    create_view(
        "gold_cells",
        f"SELECT {', '.join(GOLD_COLUMNS)} FROM {namespace}.gold_cells_stored",
    )
    id_range_folders = lake.survivors.consolidate()
    for part, columns in (
        (ACCEPTED_PART, ", ".join(SILVER_COLUMNS)),
        (REJECTED_PART, _REJECT_COLUMNS),
    ):
        partition_folders = {
            id_range: f"{folder}/part={part}"
            for id_range, folder in id_range_folders.items()
        }
        register_external_table(
            lake.survivors,
            f"{namespace}.{part}_stored",
            partition_folders,
            f"{VALIDATED_SCHEMA}, id_range bigint",
        )
        create_view(part, f"SELECT {columns} FROM {namespace}.{part}_stored")
    if sources := _get_bronze_sources(lake):
        columns = ", ".join(StructType.fromDDL(lake.bronze_transactions.schema).names)
        create_view(
            "bronze_transactions",
            " UNION ALL ".join(f"SELECT {columns} FROM {source}" for source in sources),
        )


def register_external_table(
    table: Table,
    name: str,
    location: str | Mapping[str, str],
    schema: str | None = None,
) -> None:
    """Create or replace the external table ``name``.

    ``location`` is either a single folder or a mapping from each value of the first partition column to its folder.
    """
    spark = table.spark
    root, partition_column, partitions = (
        (location, "", {})
        if isinstance(location, str)
        else (table.path, table.partition_by[0], location)
    )
    if spark.catalog.tableExists(name):
        # Dropping an external table keeps its files, but dropping a managed table would delete its data.
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise FileExistsError(
                f"{name} is in the catalog, and is not an external table"
            )
        spark.sql("DROP TABLE IDENTIFIER(?)", [name])
    partition_clause = (
        f"PARTITIONED BY ({partition_column})" if partition_column else ""
    )
    definition = f"({schema or table.schema}) USING {table.version().format} {partition_clause} LOCATION ?"
    spark.sql(f"CREATE TABLE IDENTIFIER(?) {definition}", [name, root])
    add_partition_sql = (
        f"ALTER TABLE IDENTIFIER(?) ADD PARTITION ({partition_column} = ?) LOCATION ?"
    )
    for value, folder in partitions.items():
        spark.sql(add_partition_sql, [name, value, folder])


def _get_bronze_sources(lake: Lake) -> list[str]:
    """Return SQL path references to the Bronze transaction folders.

    This is the largest table and it is append-only, so a view over its folders avoids rewriting it.
    """
    sources = [
        (table.version().format, f"{table.path}/{{{','.join(folders)}}}")
        for table in (lake.bronze_transactions, lake.bronze_deliveries)
        if (folders := table.folders())
    ]
    if read_streamed_bronze(lake).inputFiles():
        sources.append(("parquet", lake.streamed_bronze_dir))
    return [
        f"{file_format}.`{path.replace('`', '``')}`" for file_format, path in sources
    ]
