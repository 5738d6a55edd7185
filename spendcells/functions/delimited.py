"""Parse CSV lines stored in a string column.

``from_csv`` does not report a line's field count and misparses embedded line breaks, so lines
are split with a regex instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

_FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields. Double-quoted fields may contain commas and are unquoted."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        field.startswith('"') & field.endswith('"') & (field != '"'), unquoted
    ).otherwise(field)
