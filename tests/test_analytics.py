"""Tests for the segmentation queries against hand-computed results."""

import pytest

from spendcells.analytics.dominance import (
    customers_with_top_category_mismatch,
    rolling_dominant_categories,
)
from spendcells.analytics.projection import project_segment_sizes
from spendcells.analytics.shares import mean_monthly_shares, pooled_shares
from spendcells.analytics.switches import (
    all_switches,
    first_last_switches,
    within_half_switches,
    pivot_dominant_categories,
    indexed_top_categories,
    longest_category_streaks,
    switches_after_months,
    switches_between,
    category_transitions,
)
from tests.helpers import assert_same_rows, build_gold_df, rows

# Each customer's dominant category from January to June; a dash is a month without transactions.
HISTORIES = {
    "loyal": "FFFFFF",
    "moves": "FFFTTT",
    "returns": "FTTFFF",
    "skips": "F-T-T-",
    "once": "---T--",
}
CATEGORY_BY_CODE = {"F": "Fuel", "T": "Travel"}


@pytest.fixture(scope="module")
def gold(spark):
    purchases = [
        (customer_id, f"2025-0{month}", CATEGORY_BY_CODE[code], 10)
        for customer_id, history in HISTORIES.items()
        for month, code in enumerate(history, 1)
        if code != "-"
    ]
    return build_gold_df(spark, purchases)


def test_switch_definitions_return_different_results(gold):
    top_categories_df = indexed_top_categories(gold)
    assert rows(first_last_switches(gold)) == [
        ("moves", "Fuel", "Travel"),
        ("skips", "Fuel", "Travel"),
    ]
    assert rows(
        switches_after_months(top_categories_df, 3), "customer_id", "to_category"
    ) == [("moves", "Travel"), ("returns", "Fuel")]
    assert rows(
        within_half_switches(top_categories_df), "customer_id", "from_month"
    ) == [("returns", "2025-01")]
    assert rows(switches_between(gold, "2025-01", "2025-03"), "customer_id") == [
        ("returns",),
        ("skips",),
    ]
    assert rows(
        all_switches(gold).where("months_apart > 1"), "customer_id", "months_apart"
    ) == [("skips", 2)]


def test_pivot_returns_null_for_inactive_months(gold):
    expected = [
        (customer_id, *map(CATEGORY_BY_CODE.get, history))
        for customer_id, history in HISTORIES.items()
    ]
    assert_same_rows(
        pivot_dominant_categories(indexed_top_categories(gold)).collect(), expected
    )


def test_three_month_history_has_no_mid_period_switches(gold):
    assert (
        rows(
            switches_after_months(
                indexed_top_categories(gold.where("month < '2025-04'")), 3
            )
        )
        == []
    )


def test_inactive_months_do_not_break_streaks_or_create_transitions(gold):
    skips_df = gold.where("customer_id = 'skips'")
    assert rows(longest_category_streaks(skips_df).drop("customer_id")) == [
        (1, "Fuel", "2025-01", "2025-01", 1, 10, None),
        (2, "Travel", "2025-03", "2025-05", 2, 20, "Fuel"),
    ]
    assert rows(category_transitions(skips_df)) == []


def test_projection_uses_pooled_transition_rates(gold):
    # 9 of the 11 transitions from Fuel stay in Fuel; 3 of the 4 from Travel stay in Travel.
    expected_fuel_size = 2 * 9 / 11 + 1 * 1 / 4
    expected = [
        (0, "Fuel", 2.0),
        (0, "Travel", 1.0),
        (1, "Fuel", expected_fuel_size),
        (1, "Travel", 3 - expected_fuel_size),
    ]
    assert_same_rows(project_segment_sizes(gold, months=1).collect(), expected)


def test_mean_monthly_share_differs_from_pooled_share(spark):
    purchases = [
        ("C1", "2025-01", "Fuel", 10),
        ("C1", "2025-02", "Fuel", 10),
        ("C1", "2025-02", "Travel", 30),
    ]
    gold_df = build_gold_df(spark, purchases)
    mean_rows = rows(
        mean_monthly_shares(gold_df), "merchant_category", "avg_monthly_spend_share"
    )
    assert mean_rows == [("Fuel", 0.625), ("Travel", 0.75)]
    pooled_rows = rows(
        pooled_shares(gold_df), "merchant_category", "pooled_share", "wallet_share"
    )
    assert pooled_rows == [("Fuel", 0.4, 0.4), ("Travel", 0.75, 0.6)]


def test_top_category_mismatch_requires_six_months_by_default(spark):
    purchases = [("Travel", 90), ("Fuel", 5), ("Fuel", -1)]
    customer_months = [
        (customer_id, f"2025-0{n + 1}")
        for customer_id, active_months in (("six", 6), ("five", 5))
        for n in range(active_months)
    ]
    gold_df = build_gold_df(
        spark,
        [
            (*customer_month, *purchase)
            for customer_month in customer_months
            for purchase in purchases
        ],
    )
    assert rows(customers_with_top_category_mismatch(gold_df)) == [("six", 6, 6)]
    assert rows(customers_with_top_category_mismatch(gold_df, months=None)) == [
        ("five", 5, 5),
        ("six", 6, 6),
    ]


def test_rolling_window_uses_calendar_months(spark):
    purchases = [
        ("C1", "2024-11", "Travel", 50),
        ("C1", "2025-01", "Fuel", 5),
        ("C1", "2025-02", "Fuel", 5),
    ]
    assert rows(
        rolling_dominant_categories(build_gold_df(spark, purchases)).drop("customer_id")
    ) == [
        ("2024-11", "Travel", 50, 50, False),
        ("2025-01", "Travel", 50, 55, True),
        ("2025-02", "Fuel", 10, 10, False),
    ]
