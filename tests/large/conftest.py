"""Fixtures for testing large-table query plans on small inputs."""

from datetime import datetime, timedelta

import pytest

from spendcells.operators.dedupe import first_per_key
from spendcells.schema import CATEGORIES
from tests.helpers import customer, txn, write_inputs
from tests.odd_inputs import make_edge_case_tables


@pytest.fixture(autouse=True)
def as_if_large(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="session")
def feed(tmp_path_factory) -> str:
    """Write the edge-case tables plus 30,000 synthetic transactions with unique IDs and known customers."""
    tables = dict(make_edge_case_tables())
    regular_txns = []
    for i in range(30_000):
        timestamp = datetime(2025, 1, 1) + timedelta(hours=i // 7)
        values = (
            f"{timestamp:%Y-%m-%d}",
            f"S{i % 97}",
            CATEGORIES[i % 7],
            f"{i * 37 % 901}.50",
            timestamp,
        )
        regular_txns.append(txn(f"P{i * 100:09d}", f"Q{i % 50}", *values))
    tables["card_txns"] = [*tables["card_txns"], *regular_txns]
    tables["card_customers"] = [
        *tables["card_customers"],
        *(customer(f"Q{i}") for i in range(50)),
    ]
    return write_inputs(tmp_path_factory.mktemp("feed"), **tables)


@pytest.fixture
def ranked_rows(monkeypatch) -> list[int]:
    """Record how many rows each ``first_per_key`` deduplication has to shuffle and sort."""
    row_counts = []

    def first_per_key_spy(df, keys, order):
        row_counts.append(df.count())
        return first_per_key(df, keys, order)

    for module in ("plans.silver", "streaming.transactions"):
        monkeypatch.setattr(f"spendcells.{module}.first_per_key", first_per_key_spy)
    return row_counts
