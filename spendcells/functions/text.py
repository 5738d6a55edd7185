"""String normalization and row hashing."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    concat_ws,
    greatest,
    initcap,
    length,
    lit,
    map_from_arrays,
    regexp_substr,
    sha2,
    shiftright,
    to_json,
    translate,
    trim,
    try_element_at,
    when,
)


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null, as a CSV reader does. Whitespace is preserved."""
    return when(text != "", text)


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only, so Unicode look-alikes are not case-folded to ASCII letters."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_key(text: Column) -> Column:
    """Trim spaces and lowercase ASCII letters so inconsistently formatted values match."""
    return ascii_lower(trim(text))


def normalize_label(text: Column) -> Column:
    """Trim spaces and capitalize each word."""
    return initcap(trim(text))


def canonical_label(text: Column, labels: Sequence[str]) -> Column:
    """Return the matching entry in ``labels``, ignoring ASCII case and surrounding spaces, or null if none matches."""
    labels_by_key = map_from_arrays(
        array(*[normalize_key(lit(label)) for label in labels]), lit(list(labels))
    )
    return when(text.isin(*labels), text).otherwise(
        try_element_at(labels_by_key, normalize_key(text))
    )


def row_hash(columns: Sequence[str], unambiguous: bool = False) -> Column:
    """Return the hex SHA-256 of the string columns joined by ``||``, treating null as an empty string.

    This encoding cannot distinguish null from an empty string, or ``("a||b", "c")`` from ``("a", "b||c")``.
    Set ``unambiguous`` to hash the values as a JSON array instead, which avoids these collisions.
    """
    if unambiguous:
        return sha2(to_json(array(*columns)), 256)
    return sha2(concat_ws("||", *[coalesce(name, lit("")) for name in columns]), 256)


def serial_range(identifier: Column) -> Column:
    """Return the range bucket for an ID's numeric suffix, or 0 if it has none.

    A bucket spans 2**20 values or about 1% of its lower bound, whichever is larger. This gives fewer
    than 1,000 buckets for 12-digit suffixes, and each covers a small fraction of a table of any size.
    """
    block = shiftright(
        coalesce(regexp_substr(identifier, lit("[0-9]+$")).try_cast("bigint"), lit(0)),
        20,
    )
    bucket_width = call_function(
        "shiftleft", lit(1).cast("bigint"), greatest(length(F.bin(block)) - 7, lit(0))
    )
    return block - block % bucket_width
