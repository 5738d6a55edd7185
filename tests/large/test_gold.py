from spendcells.plans import gold
from tests.helpers import build_test_lake, customer, rows, txn


def test_shuffle_by_customer_excludes_month_and_category_strings(spark, monkeypatch):
    shuffled_dtypes, original_spread = [], gold.spread
    monkeypatch.setattr(gold, "TXNS_PER_TASK", 1)
    monkeypatch.setattr(
        gold,
        "spread",
        lambda df, *args: shuffled_dtypes.append(df.dtypes)
        or original_spread(df, *args),
    )
    days = ("2024-12-31", "2025-01-01")
    categories = ("Fuel", "Health")
    txns = [
        txn(f"T{n}", day=days[n % 2], category=categories[n // 9]) for n in range(10)
    ]
    lake = build_test_lake(spark, txns, [customer("C1")])
    assert [name for name, dtype in shuffled_dtypes[0] if dtype == "string"] == [
        "customer_id"
    ]
    assert rows(
        lake.gold.read(), "month", "merchant_category", "spend", "is_dominant"
    ) == [
        ("2024-12", "Fuel", 50, 1),
        ("2025-01", "Fuel", 40, 1),
        ("2025-01", "Health", 10, 0),
    ]
