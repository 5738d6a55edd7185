"""Silver layer: deduplicate transactions by id, then accept or quarantine them using four validation rules.

Deduplication runs on the raw strings before validation, so an invalid row is never replaced by a valid
duplicate and the result doesn't depend on arrival order. The rules, in order: the customer exists in
the master, the amount is numeric, the category is known, and the date is a valid calendar date.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    count,
    count_if,
    lit,
    size,
    unhex,
    when,
    xxhash64,
)

from spendcells.functions.dates import parse_day
from spendcells.functions.numbers import null_to_zero, parse_decimal
from spendcells.functions.text import canonical_label, row_hash
from spendcells.operators.checks import (
    key_totals,
    measure,
    repeated_keys,
    require_equal,
)
from spendcells.operators.dedupe import SortOrder, first_per_key
from spendcells.operators.joins import fits_broadcast, join_skewed
from spendcells.operators.key_filter import split_by_bloom_filter
from spendcells.operators.parallel import run_in_parallel
from spendcells.operators.task_sizes import small_scans
from spendcells.plans.bronze import read_bronze, write_bronze_from_inputs
from spendcells.plans.lake import Lake
from spendcells.schema import (
    AMOUNT_TYPE,
    CATEGORIES,
    REJECT_REASONS,
    SILVER_COLUMNS,
    TXN_COLUMNS,
)
from spendcells.sources.inputs import read_normalized_input
from spendcells.sources.keyed_table import KeyedTable, with_source_file
from spendcells.sources.scratch import Materializer, scratch
from spendcells.sources.table import COMPRESSION

ACCEPTED_PART = "silver_transactions"
REJECTED_PART = "silver_rejects"


def get_dedup_order() -> SortOrder:
    """Return the deduplication sort order (ascending, nulls first); the first raw row per id is kept.

    The row hash sorts identically in binary form and is half the size to shuffle. The customer id only
    breaks ties between rows whose hashes collide because a value contains the hash separator.
    """
    return [
        "txn_date",
        "merchant_id",
        "amount",
        unhex(row_hash(TXN_COLUMNS)).alias("_row_hash"),
        "customer_id",
    ]


def survivors(raw: DataFrame) -> DataFrame:
    """Deduplicate raw rows by transaction id."""
    return first_per_key(raw.select(*TXN_COLUMNS), ["txn_id"], get_dedup_order())


def parse_amount(text: Column) -> Column:
    """Parse a signed amount, returning null (never zero) if the text is non-numeric or overflows."""
    return parse_decimal(text, AMOUNT_TYPE)


def with_clean_values(raw: DataFrame) -> DataFrame:
    """Parse the amount and normalize the category, keeping the raw values, and add the first rejection ``reason``.

    Only the three row-level rules are applied; the customer is not checked.
    """
    category = col("merchant_category")
    amount = col("amount")
    typed = raw.withColumns(
        {
            "merchant_category_raw": category,
            "amount_raw": amount,
            "merchant_category": canonical_label(category, CATEGORIES),
            "amount": parse_amount(amount),
        }
    )
    reason = (
        when(amount.isNull(), "unparseable_amount")
        .when(category.isNull(), "unknown_category")
        .when(parse_day(col("txn_date")).isNull(), "unparseable_date")
    )
    return typed.withColumn("reason", reason)


def apply_validation_rules(
    raw: DataFrame, customers: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Clean each raw row and set ``reason`` to the first rule that it fails, or null if it is valid.

    ``probe`` is a DataFrame that is cheaper to scan than ``raw``, used to detect skewed customer ids.
    """
    known_customers = (
        customers.select("customer_id").distinct().withColumn("_known", lit(True))
    )
    joined = join_skewed(
        with_clean_values(raw), known_customers, "customer_id", "left", probe
    )
    reason = when(col("_known").isNull(), "unknown_customer").otherwise(col("reason"))
    return joined.withColumn("reason", reason).drop("_known")


def split_fast_path_rows(
    raw: DataFrame,
    customers: DataFrame,
    existing: DataFrame | None = None,
    store: Materializer = lambda df: df,
    repeated: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into a slow path (deduplication and customer join) and a shuffle-free fast path.

    A fast-path row has a known customer and an id that appears in no other row of ``raw`` or ``existing``.
    The split uses only transaction and customer ids. Small inputs don't justify the overhead and go entirely
    to the slow path. ``repeated`` holds the duplicate ids, if they have already been computed.
    """
    ids = raw.select("txn_id")
    if fits_broadcast(ids):
        return raw, raw.limit(0)
    if repeated is None:
        repeated = store(
            repeated_keys(
                ids if existing is None else ids.unionAll(existing.select("txn_id")),
                ["txn_id"],
            )
        )
    unknown_customers = (
        raw.select("customer_id").distinct().join(customers, "customer_id", "left_anti")
    )
    slow_path, fast_path = split_by_bloom_filter(
        raw, repeated.select("txn_id"), store(unknown_customers)
    )
    return store(slow_path), fast_path


def deduplicate_and_validate(
    bronze: DataFrame,
    customers: DataFrame,
    target: KeyedTable | None = None,
    store: Materializer = lambda df: df,
    repeated: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate and validate Bronze rows. If a ``target`` table is given, add its run markers for the write."""
    raw = bronze.select(*TXN_COLUMNS)
    slow_path, fast_path = split_fast_path_rows(
        with_source_file(raw) if target else raw,
        customers,
        store=store,
        repeated=repeated,
    )
    cleaned = with_clean_values(
        target.with_runs(fast_path, store) if target else fast_path
    )
    validated = apply_validation_rules(
        survivors(slow_path), customers, probe=slow_path if target else bronze
    )
    return validated.unionByName(cleaned, allowMissingColumns=True)


def with_output_partition(validated: DataFrame) -> DataFrame:
    """Add the ``part`` column, which assigns each validated row to the accepted or rejected partition."""
    return validated.withColumn(
        "part", when(col("reason").isNull(), ACCEPTED_PART).otherwise(REJECTED_PART)
    )


def select_raw_columns(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Project validated rows back to the six raw string columns, plus any ``extra_columns``."""
    raw = validated.withColumns(
        {"merchant_category": col("merchant_category_raw"), "amount": col("amount_raw")}
    )
    return raw.select(*TXN_COLUMNS, *extra_columns)


def accepted(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the rows that passed validation, with the Silver columns and any ``extra_columns``."""
    return validated.where(col("reason").isNull()).select(
        *SILVER_COLUMNS, *extra_columns
    )


def select_rejects(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their raw values and rejection reason."""
    return select_raw_columns(validated.where(col("reason").isNotNull()), "reason")


def get_well_formed_transactions(bronze: DataFrame) -> DataFrame:
    """Return Silver transactions without the customer check, for plans that join the master downstream."""
    return accepted(with_clean_values(survivors(bronze)))


def read_silver(lake: Lake) -> DataFrame:
    """Read the stored Silver transactions."""
    return accepted(lake.survivors.read().where(col("part") == ACCEPTED_PART))


def read_rejects(lake: Lake) -> DataFrame:
    """Read the stored rejects."""
    return select_rejects(lake.survivors.read().where(col("part") == REJECTED_PART))


def bronze_id_totals(lake: Lake, repeated: DataFrame | None = None) -> dict[str, int]:
    """Return the ``key_totals`` of the stored Bronze transactions and a checksum of their distinct ids.

    Passing ``repeated`` (the duplicate ids with their counts) avoids a shuffle.
    """
    return lake.measure_once(
        "bronze_ids",
        read_bronze(lake),
        lambda bronze: _compute_id_totals(bronze, repeated),
    )


def get_deduplicated_totals(lake: Lake, stored: DataFrame) -> dict:
    """Return row counts by partition and reason, Silver's category count and net spend, and an id checksum."""
    reason = col("reason")
    is_reject = (col("part") == REJECTED_PART) & reason.isNotNull()
    is_accepted = (col("part") == ACCEPTED_PART) & reason.isNull()
    totals = {
        "silver_rows": count_if(is_accepted),
        "reject_rows": count_if(is_reject),
        **{
            f"{name}_rejects": count_if(is_reject & (reason == name))
            for name in REJECT_REASONS
        },
        "silver_categories": size(
            collect_set(when(is_accepted, col("merchant_category")))
        ),
        "net_spend": null_to_zero(F.sum(when(is_accepted, col("amount")))).cast(
            "string"
        ),
        "ids": count("*"),
        "id_checksum": _id_checksum(),
    }
    return lake.measure_once("silver", stored, lambda df: measure(df, **totals))


def write_silver(
    lake: Lake,
    bronze: DataFrame,
    customers: DataFrame,
    count_ids: Callable[[DataFrame | None], dict[str, int]] | None = None,
) -> None:
    """Overwrite the Silver customers, transactions and rejects, provided that row counts reconcile with Bronze.

    ``bronze`` is read several times and must be a scan or a union of scans, so materialize any join first.
    """
    count_ids = count_ids or partial(_compute_id_totals, bronze)

    def reconcile_row_counts(repeated: DataFrame | None, stored: DataFrame) -> None:
        silver_totals, id_totals = run_in_parallel(
            lake.spark,
            lambda: get_deduplicated_totals(lake, stored),
            lambda: count_ids(repeated),
        )
        actual = {
            "bronze_rows": id_totals["extra_rows"]
            + silver_totals["reject_rows"]
            + silver_totals["silver_rows"],
            "rejects": silver_totals["reject_rows"],
        }
        expected = {
            "bronze_rows": id_totals["rows"],
            "rejects": id_totals["distinct_keys"] - silver_totals["silver_rows"],
        }
        require_equal("Silver", actual, expected)

    def write_transactions() -> None:
        with scratch(lake.spark, COMPRESSION) as store:
            ids = bronze.select("txn_id")
            repeated = (
                None if fits_broadcast(ids) else store(repeated_keys(ids, ["txn_id"]))
            )
            validated = deduplicate_and_validate(
                bronze, customers, lake.survivors, store, repeated
            )
            lake.survivors.replace(
                with_output_partition(validated),
                audit=partial(reconcile_row_counts, repeated),
            )

    with small_scans(lake.spark):
        run_in_parallel(
            lake.spark,
            write_transactions,
            lambda: lake.silver_customers.replace(customers),
        )


def build_silver(lake: Lake) -> None:
    """Build the Silver tables from the stored Bronze tables."""
    write_silver(
        lake,
        read_bronze(lake),
        lake.bronze_customers.read(),
        partial(bronze_id_totals, lake),
    )


def create_lake_with_silver(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> Lake:
    """Create a lake and write its Silver tables directly from the input tables."""
    lake = Lake(spark, root)
    write_silver(
        lake,
        read_normalized_input(spark, data_dir, "card_txns"),
        read_normalized_input(spark, data_dir, "card_customers"),
    )
    return lake


def silver_transactions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write Bronze, build Silver from it, and return the accepted transactions as stored."""
    lake = Lake(spark, root)
    write_bronze_from_inputs(lake, data_dir)
    build_silver(lake)
    return read_silver(lake)


def silver_rejects(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the stored rejects, first building Silver from the input tables if ``data_dir`` is not a lake."""
    lake = Lake.find(spark, data_dir) or create_lake_with_silver(spark, data_dir, root)
    lake.survivors.require_written()
    return read_rejects(lake)


def _compute_id_totals(bronze: DataFrame, repeated: DataFrame | None) -> dict[str, int]:
    if repeated is None:
        return (
            key_totals(bronze, ["txn_id"], _id_checksum().alias("id_checksum"))
            .first()
            .asDict()
        )
    occurrences = col("count")
    row_count = count_if(occurrences.isNull())
    duplicate_count = null_to_zero(F.sum(occurrences - 1))
    # An id that occurs an even number of times cancels out of the XOR checksum, so include it once more.
    checksum_term = when(null_to_zero(occurrences) % 2 == 0, xxhash64("txn_id"))
    return measure(
        bronze.select("txn_id").unionByName(repeated, allowMissingColumns=True),
        rows=row_count,
        distinct_keys=row_count - duplicate_count,
        repeated_keys=count(occurrences),
        extra_rows=duplicate_count,
        id_checksum=bit_xor(checksum_term),
    )


def _id_checksum() -> Column:
    return bit_xor(xxhash64("txn_id"))
