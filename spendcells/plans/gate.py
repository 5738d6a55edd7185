"""Validation gate: run and report all data quality checks, then fail the job if a blocking check failed."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from spendcells.analytics.switches import within_half_switches, indexed_top_categories
from spendcells.operators.checks import CheckFailed, key_totals, measure
from spendcells.operators.parallel import run_in_parallel
from spendcells.operators.rows import create_literal_df
from spendcells.operators.task_sizes import small_scans
from spendcells.plans.bronze import read_bronze, write_bronze_from_inputs
from spendcells.plans.gold import build_gold, get_stored_gold_totals
from spendcells.plans.lake import Lake
from spendcells.plans.silver import (
    bronze_id_totals,
    build_silver,
    read_silver,
    get_deduplicated_totals,
)
from spendcells.quality.customers import (
    check_attribute_distribution,
    find_id_coverage_errors,
)
from spendcells.quality.expectations import DEFAULT_EXPECTATIONS, Expectations
from spendcells.quality.raw_feed import check_anomaly_thresholds
from spendcells.quality.rosters import build_expected_segments, check_segment_membership

log = logging.getLogger(__name__)


class CheckResult(NamedTuple):
    """The result of one check, which passes if the ``observed`` violation count is zero."""

    name: str
    blocking: bool
    observed: int

    @property
    def status(self) -> str:
        return "FAIL" if self.observed else "PASS"


def compute_control_totals(
    lake: Lake, expectations: Expectations = DEFAULT_EXPECTATIONS
) -> dict[str, int]:
    """Compute the control totals of the stored tables, keyed by name.

    Metrics are computed in parallel. Those that write audits cached for the same data are reused.
    """
    customers_df = lake.silver_customers.read()
    gold_df = lake.gold.read()
    bronze_id_stats = bronze_id_totals(lake)
    with small_scans(lake.spark):
        results = run_in_parallel(
            lake.spark,
            lambda: _compute_segment_totals(gold_df, customers_df, expectations),
            lambda: _compute_bronze_totals(
                lake, bronze_id_stats, customers_df, expectations
            ),
            lambda: get_stored_gold_totals(
                lake, gold_df, expectations.categories_per_month
            ),
            lambda: _compute_silver_totals(lake, bronze_id_stats),
            lambda: _compute_id_totals(customers_df, "customer_id", "customers"),
            lambda: measure(
                find_id_coverage_errors(customers_df, expectations),
                customer_ids_off_range=count("*"),
            ),
            lambda: measure(
                check_attribute_distribution(customers_df, expectations),
                attribute_values_off_mix=count_if(~col("passed")),
            ),
        )
    return {name: value for totals in results for name, value in totals.items()}


def build_checks(
    totals: Mapping[str, int], strict: bool, exact_totals: Mapping[str, int]
) -> list[CheckResult]:
    """Build the thirteen standard checks, plus one blocking check for each entry in ``exact_totals``.

    The first six verify pipeline integrity and are always blocking. The other seven verify
    expectations about the data and are blocking only if ``strict`` is set.
    """
    if unknown_names := sorted(set(exact_totals) - set(totals)):
        raise ValueError(f"no such control totals: {', '.join(unknown_names)}")
    reconciled_rows = (
        totals["duplicate_extras"] + totals["reject_rows"] + totals["silver_rows"]
    )
    return [
        CheckResult("customers_unique", True, totals["repeated_customer_ids"]),
        CheckResult("txns_unique", True, totals["repeated_txn_ids"]),
        CheckResult("stages_close", True, abs(totals["bronze_rows"] - reconciled_rows)),
        CheckResult(
            "gold_closes", True, abs(totals["silver_rows"] - totals["gold_txns"])
        ),
        CheckResult("shares_sum", True, totals["months_with_shares_off"]),
        CheckResult("one_dominant", True, totals["months_without_one_dominant"]),
        CheckResult("four_categories", strict, totals["months_of_unusual_size"]),
        CheckResult("id_range", strict, totals["customer_ids_off_range"]),
        CheckResult("category_domain", strict, totals["unknown_category_rejects"]),
        CheckResult("stable_blocks", strict, totals["unexpected_switches"]),
        CheckResult("customer_mix", strict, totals["attribute_values_off_mix"]),
        CheckResult("bronze_anomalies", strict, totals["anomalies_over_level"]),
        CheckResult("segment_rosters", strict, totals["segments_off_roster"]),
        *[
            CheckResult(f"exact_{name}", True, abs(totals[name] - value))
            for name, value in exact_totals.items()
        ],
    ]


def validate(
    lake: Lake, expectations: Expectations = DEFAULT_EXPECTATIONS, strict: bool = False
) -> DataFrame:
    """Write and return the validation report. Raise ``CheckFailed`` after the write if a blocking check failed."""
    checks = build_checks(
        compute_control_totals(lake, expectations), strict, expectations.exact_totals
    )
    rows = [(*check, check.status) for check in checks]
    report_df = lake.validation.replace(
        create_literal_df(lake.spark, rows, lake.validation.schema)
    )
    for check in checks:
        log.info("%s %s: %d", check.status, check.name, check.observed)
    failures = {
        check.name: f"found {check.observed}"
        for check in checks
        if check.blocking and check.observed
    }
    if failures:
        raise CheckFailed("validation", failures)
    return report_df


def validation_gate(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build Bronze, Silver and Gold, and return one PASS or FAIL row per check."""
    return validate(_build_all_layers(spark, data_dir, root))


def control_totals(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build Bronze, Silver and Gold, and return all control totals, for sign-off or as a baseline for later runs."""
    totals = compute_control_totals(_build_all_layers(spark, data_dir, root))
    return create_literal_df(
        spark, sorted(totals.items()), "total_name string, observed bigint"
    )


def _build_all_layers(spark: SparkSession, data_dir: str, root: str | None) -> Lake:
    lake = Lake(spark, root)
    write_bronze_from_inputs(lake, data_dir)
    build_silver(lake)
    build_gold(lake)
    return lake


def _compute_id_totals(
    df: DataFrame, id_column: str, row_count_name: str
) -> dict[str, int]:
    totals = key_totals(df, [id_column]).first()
    return {row_count_name: totals.rows, f"repeated_{id_column}s": totals.repeated_keys}


def _compute_silver_totals(
    lake: Lake, bronze_id_stats: Mapping[str, int]
) -> dict[str, int]:
    """Compute Silver's control totals, including the number of duplicate transaction IDs.

    If the deduplicated rows match the count and checksum of Bronze's distinct IDs, each ID appears
    once. Otherwise, fall back to grouping by ID.
    """
    totals = get_deduplicated_totals(lake, lake.survivors.read())
    del totals["net_spend"]
    if (totals.pop("ids"), totals.pop("id_checksum")) == (
        bronze_id_stats["distinct_keys"],
        bronze_id_stats["id_checksum"],
    ):
        return {**totals, "repeated_txn_ids": 0}
    return {**totals, **_compute_id_totals(read_silver(lake), "txn_id", "silver_rows")}


def _compute_bronze_totals(
    lake: Lake,
    bronze_id_stats: Mapping[str, int],
    customers_df: DataFrame,
    expectations: Expectations,
) -> dict[str, int]:
    anomaly_checks = check_anomaly_thresholds(
        read_bronze(lake), customers_df, expectations, bronze_id_stats["extra_rows"]
    ).collect()
    return {
        "bronze_rows": bronze_id_stats["rows"],
        **{check.measure: check.observed for check in anomaly_checks},
        "anomalies_over_level": sum(not check.passed for check in anomaly_checks),
    }


def _compute_segment_totals(
    gold_df: DataFrame, customers_df: DataFrame, expectations: Expectations
) -> dict[str, int]:
    spark = gold_df.sparkSession
    top_categories_df, expected_segments = run_in_parallel(
        spark,
        lambda: indexed_top_categories(gold_df),
        lambda: build_expected_segments(customers_df, expectations),
    )
    segment_checks, unexpected_switches = run_in_parallel(
        spark,
        check_segment_membership(top_categories_df, expected_segments).collect,
        within_half_switches(top_categories_df).count,
    )
    return {
        **{check.segment: check.observed for check in segment_checks},
        "segments_off_roster": sum(not check.passed for check in segment_checks),
        "unexpected_switches": unexpected_switches,
    }
