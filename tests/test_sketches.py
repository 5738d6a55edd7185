"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col, lit, when

from spendcells.analytics.sketches import (
    QUANTILES,
    audience_overlaps,
    find_heavy_hitters,
)
from spendcells.queries import QUERIES
from tests.helpers import assert_same_rows, rows, run_reference_sql


def silver(data_dir: str, columns: str) -> list[tuple]:
    query = f"SELECT {columns} FROM result JOIN card_customers USING (customer_id)"
    return run_reference_sql(data_dir, "silver_transactions", query).fetchall()


def test_active_customers(spark, any_data):
    customers_by_group = defaultdict(list)
    for month, category, customer_id in silver(
        any_data, "left(txn_date, 7), merchant_category, customer_id"
    ):
        for group in product((month, "ALL"), (category, "ALL")):
            customers_by_group[group].append(customer_id)
    result = rows(QUERIES["approx_active_customers"](spark, any_data))
    assert [row[:3] for row in result] == sorted(
        (*group, len(ids)) for group, ids in customers_by_group.items()
    )
    for month, category, _, estimate in result:
        assert estimate == pytest.approx(
            len(set(customers_by_group[month, category])), rel=0.05, abs=2
        )


def test_amount_quantiles(spark, any_data):
    amounts = defaultdict(list)
    for category, card_type, amount in silver(
        any_data, "merchant_category, nullif(card_type, ''), amount"
    ):
        if amount > 0:
            amounts[category, card_type].append(amount)
    result = QUERIES["approx_amount_quantiles"](spark, any_data).collect()
    assert_same_rows(
        [row[:3] for row in result],
        [(*group, len(values)) for group, values in amounts.items()],
    )
    for row, (name, quantile) in product(result, QUANTILES.items()):
        sorted_amounts = sorted(amounts[row[:2]])
        ranks = range(
            bisect_left(sorted_amounts, row[name]) + 1,
            bisect_right(sorted_amounts, row[name]) + 1,
        )
        assert any(
            abs(rank - quantile * row.purchases) <= 0.002 * row.purchases + 1
            for rank in ranks
        )


def test_heavy_keys(spark, any_data):
    expected = []
    for column in ("customer_id", "merchant_id"):
        counts = Counter(
            run_reference_sql(
                any_data, "landed_transactions", f"SELECT {column} FROM result"
            ).fetchall()
        )
        expected += [
            (column, key, count)
            for (key,), count in counts.items()
            if key and count * 100 >= counts.total()
        ]
    assert expected
    assert rows(QUERIES["approx_heavy_keys"](spark, any_data)) == sorted(expected)


def test_finds_heavy_hitter_at_exactly_one_percent_among_unique_keys(spark):
    key = when(col("id") % 100 == 99, "heavy").otherwise(col("id").cast("string"))
    assert rows(
        find_heavy_hitters(
            spark.range(0, 100_000, 1, 7).select(key.alias("key")), ["key"]
        )
    ) == [("key", "heavy", 1000)]


def test_audience_overlap(spark, any_data):
    audiences = defaultdict(set)
    for category, customer_id, amount in silver(
        any_data, "merchant_category, customer_id, amount"
    ):
        if amount > 0:
            audiences[category].add(customer_id)
    result = rows(QUERIES["approx_audience_overlap"](spark, any_data))
    assert [row[:2] for row in result] == list(combinations(sorted(audiences), 2))
    for a, b, union_size, intersection_size in result:
        exact = (len(audiences[a] | audiences[b]), len(audiences[a] & audiences[b]))
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=max(0.05 * exact[0], 2)
        )
        assert 0 <= intersection_size <= union_size


def test_audience_overlap_beyond_exact_sketch_capacity(spark):
    def make_purchases(category: str, start: int, end: int):
        ids_df = spark.range(start, end).select(
            col("id").cast("string").alias("customer_id")
        )
        return ids_df.withColumns(
            {"merchant_category": lit(category), "amount": lit(1)}
        )

    purchases_df = make_purchases("Dining", 0, 300_000).union(
        make_purchases("Fuel", 200_000, 500_000)
    )
    ((*_, union_size, intersection_size),) = rows(audience_overlaps(purchases_df))
    assert (union_size, intersection_size) == pytest.approx(
        (500_000, 100_000), abs=10_000
    )
