"""Tests that streaming results are unaffected by batch boundaries, restarts and replayed batches."""

import random
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from spendcells.operators.checks import DrillStop
from spendcells.operators.rows import create_literal_df
from spendcells.plans.lake import Lake
from spendcells.queries import QUERIES
from spendcells.schema import AMOUNT_TYPE, CATEGORIES
from spendcells.sources.inputs import nullify_empty_strings
from spendcells.sources.scratch import materialize
from spendcells.sources.table import Table
from spendcells.streaming.alerts import pivot_category_spend, detect_leader_changes
from spendcells.streaming.daily import (
    get_daily_spend_table,
    get_late_rows_table,
    start_daily_spend,
)
from tests.helpers import (
    assert_same_rows,
    customer,
    create_input_df,
    largest_partition_fraction,
    rows,
    txn,
    write_table,
)


@pytest.fixture
def crashing(monkeypatch):
    """Wrap a job so that, in its second batch, it crashes and restarts after the first commit to each table."""
    original_commit = Table._mark
    crashed_paths = set()
    job_starts = []

    def commit_and_crash(table, *args):
        original_commit(table, *args)
        if len(job_starts) == 2 and table.path not in crashed_paths:
            crashed_paths.add(table.path)
            raise DrillStop(table.path)

    def restart_until_done(start_job, input_dir):
        job_starts.append(input_dir)
        while True:
            query = start_job(input_dir)
            try:
                query.awaitTermination()
                return query
            except StreamingQueryException as error:
                assert "DrillStop" in str(error)

    monkeypatch.setattr(Table, "_mark", commit_and_crash)
    yield lambda start_job: partial(restart_until_done, start_job)
    assert crashed_paths


def create_lake_with_customers(spark, customers) -> Lake:
    lake = Lake(spark)
    lake.silver_customers.replace(
        nullify_empty_strings(create_input_df(spark, "card_customers", customers))
    )
    return lake


def stream_deliveries(lake: Lake, start_job, *batches: list[tuple]) -> None:
    input_dir = Path(lake.root, "inbox")
    for i, txns in enumerate(batches):
        write_table(input_dir / f"delivery-{i}/rows.parquet", "card_txns", txns)
        start_job(lake, str(input_dir)).awaitTermination()


def test_daily_window_closes_after_exactly_seven_days(spark):
    lake = create_lake_with_customers(spark, [customer("C1")])
    before_cutoff = datetime(2025, 1, 12, 23, 59, 59)
    at_cutoff = datetime(2025, 1, 13)
    first_batch = [
        txn("in time", arrived=before_cutoff),
        txn("bad at first", amount="NA"),
    ]
    second_batch = [
        txn("in time", amount="1", arrived=at_cutoff),
        txn("bad at first", arrived=at_cutoff),
    ]
    stream_deliveries(lake, start_daily_spend, first_batch, second_batch)
    assert rows(get_daily_spend_table(lake).read(), "txns", "spend", "late_txns") == [
        (1, 10, 1)
    ]
    assert rows(get_late_rows_table(lake).read(), "txn_id") == [("bad at first",)]


def test_alerts_for_hot_key_match_sequential_reference(spark, no_broadcast):
    rng = random.Random(9)
    start_time = datetime(2025, 3, 9)
    txns = [
        (
            rng.choice(["fleet", f"C{rng.randrange(300)}"]),
            start_time + timedelta(seconds=rng.randrange(20_000)),
            *spend,
        )
        for spend in [
            (rng.choice(CATEGORIES[:3]), rng.randint(-9, 9)) for _ in range(20_000)
        ]
    ]
    prior_txns = [("fleet", start_time - timedelta(days=1), "Travel", 20)]

    totals_by_customer, leaders, expected = {}, {}, []
    sorted_txns = sorted(prior_txns + txns)
    for (customer_id, time, category, amount), next_txn in zip(
        sorted_txns, [*sorted_txns[1:], ()]
    ):
        category_totals = totals_by_customer.setdefault(customer_id, {})
        category_totals[category] = category_totals.get(category, 0) + amount
        if next_txn[:2] != (customer_id, time):
            leader = max(sorted(category_totals), key=category_totals.get)
            if leaders.get(customer_id, leader) != leader:
                expected.append(
                    (
                        customer_id,
                        time,
                        leaders[customer_id],
                        leader,
                        category_totals[leader],
                    )
                )
            leaders[customer_id] = leader

    schema = f"customer_id string, arrived_at timestamp_ntz, merchant_category string, amount {AMOUNT_TYPE}"
    batch_df = materialize(create_literal_df(spark, txns, schema))
    alerts_df = detect_leader_changes(
        batch_df,
        pivot_category_spend(
            create_literal_df(spark, prior_txns, schema), "customer_id"
        ),
    )
    assert_same_rows(alerts_df.collect(), expected)


def test_hot_key_rows_are_spread_across_partitions(spark, no_broadcast):
    # Amounts increase and categories alternate, so every row after the first triggers an alert.
    batch_df = spark.range(1, 20_001).selectExpr(
        "'fleet' AS customer_id",
        "timestampadd(SECOND, id, timestamp_ntz'2025-01-01') AS arrived_at",
        "if(id % 2 = 0, 'Fuel', 'Travel') AS merchant_category",
        f"cast(id AS {AMOUNT_TYPE}) AS amount",
    )
    alerts_df = detect_leader_changes(
        materialize(batch_df), pivot_category_spend(batch_df.limit(0), "customer_id")
    )
    assert alerts_df.count() == 19_999
    assert largest_partition_fraction(alerts_df) < 0.2
