"""Column expressions for date strings, month strings and timestamps."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    floor,
    lit,
    lpad,
    make_dt_interval,
    substring,
    when,
)


def parse_day(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD string as a date, returning null if it is malformed or not a valid date."""
    return when(
        text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def month_of(date_str: Column) -> Column:
    """Extract YYYY-MM from a valid YYYY-MM-DD string."""
    return substring(date_str, 1, 7)


def month_index(month: Column) -> Column:
    """Convert YYYY-MM to an integer index in which consecutive months differ by one."""
    return (
        substring(month, 1, 4).cast("int") * 12 + substring(month, 6, 2).cast("int") - 1
    )


def month_from_index(index: Column) -> Column:
    """Convert a ``month_index`` back to YYYY-MM."""
    year = floor(index / 12).cast("string")
    month = (index % 12 + 1).cast("string")
    return concat_ws("-", lpad(year, 4, "0"), lpad(month, 2, "0"))


def timestamp_ntz(text: str) -> Column:
    """Create a TIMESTAMP_NTZ literal, the type used by the inputs, independent of the session time zone."""
    return lit(text).cast("timestamp_ntz")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to seconds since the Unix epoch, independent of the session time zone."""
    return (
        (timestamp - timestamp_ntz("1970-01-01")).cast("decimal(18,6)").cast("double")
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC, matching how the inputs store times."""
    return timestamp_ntz("1970-01-01") + make_dt_interval(
        secs=timestamp.cast("decimal(18,6)")
    )
