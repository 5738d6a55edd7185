"""Tests for physical plan structure with broadcast joins disabled, to simulate tables too large to broadcast."""

import re

import pytest

from spendcells.analytics.switches import first_last_switches
from spendcells.plans.silver import read_rejects
from spendcells.queries import QUERIES
from spendcells.sources.inputs import read_input
from spendcells.sources.scratch import materialize
from spendcells.warehouse.stage import Stage
from tests.helpers import build_test_lake, customer, get_physical_plan, txn

pytestmark = pytest.mark.usefixtures("no_broadcast")

PER_CUSTOMER_QUERIES = [
    "always_disagreeing_customers",
    "customer_category_share",
    "dominant_by_count",
    "dominant_by_spend",
    "dominant_spells",
    "dominant_switches",
    "gold_conform_violations",
    "pooled_category_share",
    "rolling_dominant",
    "spend_count_disagreement",
    "switchers_first_last",
    "wallet_concentration",
    "wallet_shift",
]


@pytest.mark.parametrize("name", PER_CUSTOMER_QUERIES)
def test_per_customer_query_adds_no_shuffle_beyond_gold_build(spark, small_data, name):
    plan = get_physical_plan(QUERIES[name](spark, small_data))
    # Expect four shuffles: transactions by ID, partial aggregates by Gold key, then Gold rows and the customer master by customer ID.
    assert re.findall(r"Exchange (\w+)", plan) == ["hashpartitioning"] * 4
    assert plan.count("FileScan") == 2
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_segment_overview_scans_transactions_only_once(spark, small_data):
    assert (
        get_physical_plan(QUERIES["segment_overview"](spark, small_data)).count(
            "FileScan parquet [txn_id"
        )
        == 1
    )


def test_unused_columns_are_pruned_from_scan(spark, small_data):
    plan = get_physical_plan(QUERIES["category_spelling_map"](spark, small_data))
    assert "ReadSchema: struct<merchant_category:string>" in plan


def test_staged_line_validation_needs_no_shuffle(spark, small_data):
    plan = get_physical_plan(QUERIES["stage_line_violations"](spark, small_data))
    assert "Exchange" not in plan
    assert "Not(EqualTo(line_no,1))" in plan


def test_load_decisions_parse_lines_once_and_aggregate_before_shuffle(
    spark, small_data
):
    materialized_plans = []

    def spy_materialize(df):
        materialized_plans.append(get_physical_plan(df))
        return materialize(df)

    result = Stage.of_inputs(spark, small_data).examine(
        read_input(spark, small_data, "load_log"), store=spy_materialize
    )
    assert (
        len(
            re.findall(
                r"FileScan parquet \S*line_text",
                "".join([*materialized_plans, get_physical_plan(result.rows())]),
            )
        )
        == 1
    )
    plan_above_line_scan, _ = re.split(
        r"FileScan parquet \S*line_no", get_physical_plan(result.decisions)
    )
    assert "partial_count" in plan_above_line_scan.rpartition("Exchange")[2]


def test_filters_are_pushed_down_to_stored_tables(spark):
    lake = build_test_lake(spark, [txn("T1"), txn("T2", amount="NA")], [customer("C1")])
    assert "EqualTo(is_dominant,1)" in get_physical_plan(
        first_last_switches(lake.gold.read())
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*silver_rejects",
        get_physical_plan(read_rejects(lake)),
    )
