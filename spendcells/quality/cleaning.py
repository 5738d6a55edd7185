"""Silver cleaning reports: per-row outcomes, per-stage row counts, and the impact of unknown customers."""

from itertools import accumulate
from operator import sub

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from spendcells.functions.numbers import money_sum
from spendcells.functions.text import normalize_key, row_hash
from spendcells.operators.dedupe import flag_first
from spendcells.operators.rows import explode_rows
from spendcells.plans.layers import (
    load_bronze,
    load_customers,
    load_validated_transactions,
)
from spendcells.plans.silver import (
    deduplicate_and_validate,
    parse_amount,
    select_rejects,
    apply_validation_rules,
    get_dedup_order,
)
from spendcells.schema import REJECT_REASONS, TXN_COLUMNS


def trace_row_outcomes(bronze: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each Bronze row's ``outcome``: 'duplicate', its rejection reason after deduplication, or 'accepted'."""
    flagged = flag_first(
        bronze.select(*TXN_COLUMNS), ["txn_id"], get_dedup_order(), "survives"
    )
    outcome = when(col("survives"), coalesce("reason", lit("accepted"))).otherwise(
        "duplicate"
    )
    hashed = flagged.withColumn("_row_hash", row_hash(TXN_COLUMNS))
    return apply_validation_rules(hashed, customers, probe=bronze).select(
        "txn_id", "_row_hash", outcome.alias("outcome")
    )


def count_rows_by_stage(bronze: DataFrame, customers: DataFrame) -> DataFrame:
    """Count the input, removed and output rows of each cleaning stage in one pass over the validated rows."""
    stages = ("duplicate", *REJECT_REASONS)
    reject_counts = [
        count_if(col("reason") == reason).alias(reason) for reason in REJECT_REASONS
    ]
    totals = (
        deduplicate_and_validate(bronze, customers)
        .agg(count("*").alias("survivors"), *reject_counts)
        .withColumn("bronze_rows", bronze.agg(count("*")).scalar())
        .withColumn("duplicate", col("bronze_rows") - col("survivors"))
    )
    remaining = list(accumulate(map(col, stages), sub, initial=col("bronze_rows")))
    return totals.select(
        explode_rows(
            {
                "stage_no": lit(index + 1),
                "stage": lit(stage),
                "rows_in": remaining[index],
                "rows_removed": col(stage),
                "rows_out": remaining[index + 1],
            }
            for index, stage in enumerate(stages)
        )
    )


def summarize_unknown_customers(rejects: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the reject count and net amount per unknown customer id, and the known id that it may be a typo of."""
    unmatched = rejects.where(col("reason") == "unknown_customer").withColumn(
        "amount", parse_amount(col("amount"))
    )
    totals = unmatched.groupBy("customer_id").agg(
        count("*").alias("txns"),
        money_sum("amount").alias("net_amount"),
        count_if(col("amount").isNull()).alias("unreadable_amounts"),
    )
    normalized_id = normalize_key(col("customer_id")).alias("loose_id")
    candidates = customers.groupBy(normalized_id).agg(
        F.min("customer_id").alias("likely_customer_id")
    )
    return (
        totals.select("*", normalized_id)
        .join(candidates, "loose_id", "left")
        .drop("loose_id")
    )


def row_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the Silver outcome of every Bronze row, including rows dropped by deduplication."""
    return trace_row_outcomes(
        load_bronze(spark, data_dir), load_customers(spark, data_dir)
    )


def silver_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the row counts of the five cleaning stages from Bronze to Silver."""
    return count_rows_by_stage(
        load_bronze(spark, data_dir), load_customers(spark, data_dir)
    )


def unknown_customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the transactions and spend excluded from Silver for each unknown customer id."""
    return summarize_unknown_customers(
        select_rejects(load_validated_transactions(spark, data_dir)),
        load_customers(spark, data_dir),
    )
