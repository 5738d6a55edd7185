"""Expected values and thresholds for the data quality checks."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from fractions import Fraction

from spendcells.schema import EXPECTED_CATEGORIES_PER_MONTH

# Expected fraction of customers with each card type.
CARD_TYPE_DISTRIBUTION = {
    "Silver": Fraction(1, 2),
    "Gold": Fraction(1, 4),
    "Platinum": Fraction(1, 4),
}

# Maximum defect counts for a feed of STANDARD_FEED_ROWS rows, scaled proportionally for other feed sizes.
STANDARD_FEED_ROWS = 121_900
DEFECT_THRESHOLDS = {
    "duplicate_extras": 1500,
    "placeholder_rows": 400,
    "na_amounts": 800,
    "negative_amounts": 600,
    "spelling_anomalies": 250,
}
# Known category misspellings sent by terminals. Leading and trailing spaces are significant.
KNOWN_MISSPELLINGS = ("groceries ", "DINING", " Fuel")


@dataclass(frozen=True)
class Expectations:
    """Thresholds, distributions and reference values used by the checks. They apply to a feed of any size.

    ``mix_tolerance`` is the allowed relative deviation from an attribute value's expected customer count.
    ``exact_totals`` pins control totals, such as ``bronze_rows`` or ``gold_rows``, to the values of
    a known dataset; each becomes a blocking check.
    """

    id_format: str = "CUST%04d"
    cities: int = 10
    age_bands: int = 5
    card_types: Mapping[str, Fraction] = field(
        default_factory=CARD_TYPE_DISTRIBUTION.copy
    )
    mix_tolerance: Fraction = Fraction(1, 20)
    defect_levels: Mapping[str, int] = field(default_factory=DEFECT_THRESHOLDS.copy)
    raw_spellings: int = 11
    categories_per_month: int = EXPECTED_CATEGORIES_PER_MONTH
    switcher_percent: int = 15
    disagreeing_percent: int = 25
    exact_totals: Mapping[str, int] = field(default_factory=dict)


DEFAULT_EXPECTATIONS = Expectations()
