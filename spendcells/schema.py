"""Column names, table schemas and domain constants for the card feed."""

from collections.abc import Sequence

# The canonical merchant categories.
CATEGORIES = (
    "Groceries",
    "Fuel",
    "Dining",
    "Travel",
    "Electronics",
    "Apparel",
    "Utilities",
    "Health",
)
# Ties between categories are broken alphabetically, so category vectors use this order.
SORTED_CATEGORIES = tuple(sorted(CATEGORIES))
# Number of categories a customer is expected to use in a month.
EXPECTED_CATEGORIES_PER_MONTH = 4
# The reporting period, in months. Customers are expected to switch only at its midpoint.
REPORT_MONTHS = 6

# Sentinel values that terminals send for a missing customer id and a missing amount.
PLACEHOLDER_CUSTOMER_ID = "CUST9999"
MISSING_AMOUNT = "NA"

# Reasons the Silver layer rejects a transaction, in rule evaluation order.
REJECT_REASONS = (
    "unknown_customer",
    "unparseable_amount",
    "unknown_category",
    "unparseable_date",
)

AMOUNT_TYPE = "decimal(12,2)"
MONEY_TYPE = "decimal(22,2)"

CUSTOMER_ATTRIBUTES = ("city", "card_type", "age_band")
CUSTOMER_COLUMNS = ("customer_id", *CUSTOMER_ATTRIBUTES)
TXN_COLUMNS = (
    "txn_id",
    "customer_id",
    "txn_date",
    "merchant_id",
    "merchant_category",
    "amount",
)
SILVER_COLUMNS = (
    "txn_id",
    "customer_id",
    "txn_date",
    "merchant_id",
    "merchant_category",
    "merchant_category_raw",
    "amount",
)
CUSTOMER_MONTH_KEY = ("customer_id", "month")
CELL_KEY = (*CUSTOMER_MONTH_KEY, "merchant_category")
GOLD_COLUMNS = (
    *CUSTOMER_COLUMNS,
    "month",
    "merchant_category",
    "txns",
    "spend",
    "customer_month_spend",
    "spend_share",
    "is_dominant",
)


def build_string_schema(columns: Sequence[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{name} string" for name in columns)


CUSTOMER_SCHEMA = build_string_schema(CUSTOMER_COLUMNS)
TXN_SCHEMA = build_string_schema(TXN_COLUMNS)
INGESTION_METADATA_SCHEMA = (
    "_source_file string, _ingested_at timestamp, _row_hash string"
)
SILVER_SCHEMA = f"{build_string_schema(SILVER_COLUMNS[:-1])}, amount {AMOUNT_TYPE}"
VALIDATED_SCHEMA = f"{SILVER_SCHEMA}, amount_raw string, reason string"
GOLD_SCHEMA = (
    f"{CUSTOMER_SCHEMA}, month string, merchant_category string, txns bigint, spend {MONEY_TYPE}, "
    f"customer_month_spend {MONEY_TYPE}, spend_share double, is_dominant int"
)
