"""Upsert an incoming customer file into the customer master and propagate the changes to Silver and Gold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from spendcells.operators.checks import (
    measure,
    repeated_keys,
    require_equal,
    require_zero,
)
from spendcells.operators.parallel import run_in_parallel
from spendcells.operators.ranking import with_global_row_number
from spendcells.plans.incremental import (
    added,
    install_survivors,
    refresh_gold,
    reopened,
)
from spendcells.plans.lake import Lake
from spendcells.plans.layers import load_gold
from spendcells.plans.silver import (
    REJECTED_PART,
    create_lake_with_silver,
    apply_validation_rules,
)
from spendcells.schema import CUSTOMER_ATTRIBUTES, CUSTOMER_COLUMNS
from spendcells.sources.csv_files import is_data_line, read_lines, with_parsed_fields
from spendcells.sources.inputs import INPUT_SCHEMAS, read_normalized_input
from spendcells.sources.scratch import materialize


def diff_customer_master(master: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return every customer from either input, with the merged attributes and the merge ``action``.

    If an id has several incoming rows, the last one is used, including its nulls. Customers that are
    'absent' from the incoming data are retained. Rows with a null id are dropped.
    """
    attributes = struct(*CUSTOMER_ATTRIBUTES)
    existing = master.dropna(subset="customer_id").select(
        "customer_id", attributes.alias("held")
    )
    latest_attributes = max_by(attributes, "row_no").alias("sent")
    updates = (
        incoming.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(latest_attributes)
    )
    action = (
        when(col("held").isNull(), "inserted")
        .when(col("sent").isNull(), "absent")
        .when(col("held") == col("sent"), "unchanged")
        .otherwise("updated")
    )
    joined = existing.join(updates, "customer_id", "full").withColumn(
        "kept", coalesce("sent", "held")
    )
    return joined.select("customer_id", "kept.*", action.alias("action"))


def merge_customer_master(lake: Lake, incoming: DataFrame) -> DataFrame:
    """Upsert incoming rows into the customer master, quarantine those with a null id, and return the merge actions."""
    master = lake.silver_customers
    quarantine = lake.table("customer_rejects", INPUT_SCHEMAS["customer_refresh"])
    actions = diff_customer_master(master.read(), incoming)

    def check_unique_ids(merged: DataFrame) -> None:
        require_zero(
            "customer master",
            repeated_ids=repeated_keys(merged, ["customer_id"]).count(),
        )

    run_in_parallel(
        lake.spark,
        lambda: master.upsert(
            actions.where(col("action").isin("inserted", "updated")),
            audit=check_unique_ids,
        ),
        lambda: quarantine.replace(incoming.where(col("customer_id").isNull())),
    )
    return actions.select("customer_id", "action")


def refresh_gold_attributes(lake: Lake) -> DataFrame:
    """Update stale Gold cells with the master's attributes and return them, without reading any transactions."""
    gold = lake.gold.read()
    current = lake.silver_customers.read().select(
        "customer_id", struct(*CUSTOMER_ATTRIBUTES).alias("current")
    )
    stale = gold.join(current, "customer_id").where(
        struct(*CUSTOMER_ATTRIBUTES) != col("current")
    )
    totals = {"rows": count("*"), "spend": F.sum("spend")}

    def check_totals_unchanged(refreshed: DataFrame) -> None:
        after, before = run_in_parallel(
            lake.spark,
            lambda: measure(refreshed, **totals),
            lambda: measure(gold, **totals),
        )
        require_equal("attribute refresh", after, before)

    updated = materialize(
        stale.withColumns(
            {name: col("current")[name] for name in CUSTOMER_ATTRIBUTES}
        ).drop("current")
    )
    lake.gold.update(updated, updated, audit=check_totals_unchanged)
    return updated


def reprocess_rejects(lake: Lake) -> DataFrame:
    """Revalidate unknown-customer rejects against the current master and return the rows whose outcome changed.

    Each returned row is either accepted into Silver or rejected by the next rule that it fails.
    """
    revalidated = apply_validation_rules(
        reopened(_read_unknown_customer_rejects(lake)), lake.silver_customers.read()
    )
    return added(
        install_survivors(
            lake, revalidated.where(~col("reason").eqNullSafe("unknown_customer"))
        )
    )


def merge_customer_files(lake: Lake, path: str) -> DataFrame:
    """Merge the customer CSV at ``path`` into the master, update Silver and Gold, and return the merge actions.

    A line without exactly four fields aborts the merge, because it would erase or misalign attributes.
    """
    parsed = with_parsed_fields(
        read_lines(lake.spark, path).where(is_data_line()), CUSTOMER_COLUMNS
    )
    incoming = with_global_row_number(
        parsed, [col("file_name"), col("line_no")], "row_no"
    )
    require_zero(
        "customer delivery", malformed_lines=incoming.where("malformed").count()
    )
    with lake.lock():
        actions = merge_customer_master(lake, incoming)
        reprocess_rejects(lake)
        refresh_gold(lake)
        refresh_gold_attributes(lake)
    return actions


def customer_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the master, upsert the incoming customer file, and return each customer with its merge action."""
    lake = Lake(spark)
    actions = _write_and_merge_master(lake, data_dir)
    return (
        lake.silver_customers.read()
        .join(actions, "customer_id")
        .select(*CUSTOMER_COLUMNS, "action")
    )


def gold_attribute_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Gold, merge the incoming customer file, and return Gold with refreshed customer attributes."""
    lake = Lake(spark)
    run_in_parallel(
        spark,
        lambda: lake.gold.replace(load_gold(spark, data_dir)),
        lambda: _write_and_merge_master(lake, data_dir),
    )
    refreshed = (
        refresh_gold_attributes(lake)
        .select("customer_id", lit(True).alias("refreshed"))
        .distinct()
    )
    return (
        lake.gold.read()
        .join(refreshed, "customer_id", "left")
        .fillna(False, ["refreshed"])
    )


def reject_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver, merge the incoming customer file, replay unknown-customer rejects, and return their outcomes.

    The replay runs a second time to verify that it is idempotent.
    """
    lake = create_lake_with_silver(spark, data_dir)
    merge_customer_master(
        lake, read_normalized_input(spark, data_dir, "customer_refresh")
    )
    reprocessed = reprocess_rejects(lake)
    require_zero("repeated replay", changed_rows=reprocess_rejects(lake).count())
    is_accepted = col("reason").isNull()
    return reprocessed.unionByName(
        _read_unknown_customer_rejects(lake).drop("id_range")
    ).select(
        "txn_id",
        "customer_id",
        coalesce("reason", lit("accepted")).alias("outcome"),
        when(is_accepted, col("merchant_category")).alias("merchant_category"),
        when(is_accepted, col("amount")).alias("amount"),
    )


def _read_unknown_customer_rejects(lake: Lake) -> DataFrame:
    return lake.survivors.read().where(
        (col("part") == REJECTED_PART) & (col("reason") == "unknown_customer")
    )


def _write_and_merge_master(lake: Lake, data_dir: str) -> DataFrame:
    lake.silver_customers.replace(
        read_normalized_input(lake.spark, data_dir, "card_customers")
    )
    return merge_customer_master(
        lake, read_normalized_input(lake.spark, data_dir, "customer_refresh")
    )
