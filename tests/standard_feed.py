"""A synthetic feed that meets every default expectation exactly, so it passes validation in strict mode."""

from spendcells.quality.expectations import KNOWN_MISSPELLINGS
from spendcells.schema import CATEGORIES, MISSING_AMOUNT, PLACEHOLDER_CUSTOMER_ID

CUSTOMER_COUNT = 2000
SWITCHING_CUSTOMERS = range(300)
DISAGREEING_CUSTOMERS = range(1500, 2000)
# Expected counts for a pipeline run over this feed.
EXPECTED_TOTALS = {
    "customers": 2000,
    "bronze_rows": 121_900,
    "duplicate_extras": 1500,
    "placeholder_rows": 400,
    "na_amounts": 800,
    "negative_amounts": 600,
    "spelling_anomalies": 250,
    "raw_spellings": 11,
    "unknown_customer_rejects": 400,
    "unparseable_amount_rejects": 800,
    "reject_rows": 1200,
    "silver_rows": 119_200,
    "silver_categories": 8,
    "gold_rows": 48_000,
    "switchers_mid_period": 300,
    "switchers_first_last": 300,
    "always_disagreeing_customers": 500,
}


def customer_name(number: int) -> str:
    return f"CUST{number:04d}"


def make_standard_customers() -> list[tuple]:
    card_types = ("Silver", "Silver", "Gold", "Platinum")
    return [
        (customer_name(n), f"City {n % 10}", card_types[n % 4], f"band {n % 5}")
        for n in range(CUSTOMER_COUNT)
    ]


def make_standard_transactions() -> list[list]:
    """Generate ten purchases in four categories per customer-month. Injected defects never affect the top categories."""
    customer_months = [
        _make_monthly_transactions(number, month)
        for number in range(CUSTOMER_COUNT)
        for month in range(1, 7)
    ]
    non_dominant_rows = [purchases[4] for purchases in customer_months]
    for row in non_dominant_rows[:800]:
        row[5] = MISSING_AMOUNT
    for row in non_dominant_rows[800:1400]:
        row[5] = "-3.10"
    misspelling_by_category = {
        spelling.strip().title(): spelling for spelling in KNOWN_MISSPELLINGS
    }
    for row in non_dominant_rows[1400:1650]:
        row[4] = misspelling_by_category[row[4]]
    duplicate_rows = non_dominant_rows[1650:3150]
    orphan_rows = [
        [f"X{n}", PLACEHOLDER_CUSTOMER_ID, "2025-02-02", "M1", "Health", "9.99"]
        for n in range(400)
    ]
    return [
        *[row for purchases in customer_months for row in purchases],
        *duplicate_rows,
        *orphan_rows,
    ]


def _make_monthly_transactions(number: int, month: int) -> list[list]:
    category_offset = number + (number in SWITCHING_CUSTOMERS and month > 3)
    main_category, third_category, rare_category = (
        CATEGORIES[3 + (category_offset + step) % 5] for step in range(3)
    )
    purchases = (
        [(main_category, "40.25")] * 4
        + [(CATEGORIES[number % 3], "12.50")] * 3
        + [(third_category, f"{month}.00")] * 2
    )
    purchases.append(
        (rare_category, "900.00" if number in DISAGREEING_CUSTOMERS else "5.00")
    )
    return [
        [
            f"T{number}-{month}-{day}",
            customer_name(number),
            f"2025-{month:02d}-{day:02d}",
            f"M{day}",
            *purchase,
        ]
        for day, purchase in enumerate(purchases, 1)
    ]
