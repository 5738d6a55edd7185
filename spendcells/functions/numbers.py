"""Strict number parsing and safe division for signed monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_divide, try_mod, when

from spendcells.schema import MONEY_TYPE

_DIGITS = r"(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
# Rescaling by a very large exponent can stall a task, so such values are excluded from the cast.
_CASTABLE_PATTERN = rf"{_DIGITS}(?:[eE][+-]?0*[0-9]{{1,4}})?"
# Values that round to zero but are rejected by or excluded from the cast, such as 0e50 and 1e-99999.
_ROUNDS_TO_ZERO_PATTERN = (
    rf"(?:(?:0++(?:\.0*+)?|\.0++)[eE][+-]?[0-9]++|{_DIGITS}[eE]-0*+[0-9]{{5,}})"
)


def parse_decimal(text: Column, decimal_type: str, padding: str = r"\s") -> Column:
    """Parse a string as a decimal, rounding half away from zero. Return null on invalid input or overflow.

    A valid number has ASCII digits and an optional sign, decimal point and exponent. ``padding`` is
    a regex for the characters allowed around it. A plain cast would also accept non-ASCII digits and
    control characters.
    """

    def matches(number_pattern: str) -> Column:
        return text.rlike(rf"^{padding}*+[+-]?{number_pattern}{padding}*+\z")

    return coalesce(
        when(matches(_CASTABLE_PATTERN), text.try_cast(decimal_type)),
        when(matches(_ROUNDS_TO_ZERO_PATTERN), lit(0).cast(decimal_type)),
    )


def to_money(value: Column) -> Column:
    """Cast to ``MONEY_TYPE``, the type shared by all monetary totals."""
    return value.cast(MONEY_TYPE)


def money_sum(value: Column | str) -> Column:
    """Return the exact signed sum. Refunds reduce the total and are never dropped or made positive."""
    return to_money(F.sum(value))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def safe_divide(part: Column, total: Column) -> Column:
    """Return ``part / total`` as a double, or null if ``total`` is zero."""
    return try_divide(part.cast("double"), total.cast("double"))


def money_ratio(part: Column, total: Column) -> Column:
    """Return the ratio of two monetary amounts as the nearest double, or null if ``total`` is zero.

    Amounts are converted to cents first, because doubles represent integers exactly but not hundredths.
    """
    return try_divide(rint(part.cast("double") * 100), rint(total.cast("double") * 100))


def rounded_ratio(part: Column, total: Column, scale: int = 6) -> Column:
    """Return the exact ratio of two monetary amounts, rounded half away from zero, or null if ``total`` is zero.

    Decimal division already rounds, and double rounding can be off by one in the last digit.
    Subtracting the remainder first truncates the quotient to ``scale + 1`` places, so the division is exact.
    """
    step = total * lit(Decimal(1).scaleb(-scale - 1))
    return F.round(try_divide(part - try_mod(part, step), total), scale)
