"""Target schema enforcement: length, precision and not-null constraints that Parquet doesn't enforce."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit, struct, when

from spendcells.functions.numbers import parse_decimal

# Loaders read this literal as null, in addition to the empty string.
NULL_LITERAL = "NULL"


@dataclass(frozen=True)
class TextField:
    """A required text column of at most ``width`` code points."""

    name: str
    width: int
    stored_as = "string"
    misfit = "too_long"

    def fit(self, value: Column, is_string: bool) -> Column:
        """Cast the value to its storage type, returning null if it is too long."""
        return when(
            length(value) <= self.width, value if is_string else value.cast("string")
        )


@dataclass(frozen=True)
class DecimalField:
    """A required numeric column that must fit ``decimal_type`` after rounding half away from zero."""

    name: str
    decimal_type: str
    integer_type: str | None = None
    misfit = "bad_number"

    @property
    def stored_as(self) -> str:
        return self.integer_type or self.decimal_type

    def fit(self, value: Column, is_string: bool) -> Column:
        """Cast the value to its storage type, returning null if it is not numeric or overflows."""
        decimal_value = (
            parse_decimal(value, self.decimal_type, " ")
            if is_string
            else value.try_cast(self.decimal_type)
        )
        return decimal_value.cast(self.stored_as)


TargetFields = Sequence[TextField | DecimalField]


def target_schema(fields: TargetFields) -> str:
    """Return the DDL schema used to store valid rows."""
    return ", ".join(f"{field.name} {field.stored_as}" for field in fields)


def conform_to_schema(df: DataFrame, fields: TargetFields) -> DataFrame:
    """Cast the target columns to their storage types, replacing invalid values with null."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            field.name: _cast_field(field, dtypes[field.name] == "string")
            for field in fields
        }
    )


def validation_errors(df: DataFrame, fields: TargetFields) -> list[Column]:
    """Return one expression per target field, in order: null if the value is valid, else its ``error_struct``."""
    dtypes = dict(df.dtypes)
    return [_field_error(field, dtypes[field.name] == "string") for field in fields]


def error_struct(column_name: str | None, error_code: str) -> Column:
    """Build a struct holding a column name and its validation error code."""
    return struct(
        lit(column_name).cast("string").alias("column_name"),
        lit(error_code).alias("fault"),
    )


# These expressions are slow to build and identical for every load, so they are cached.
@cache
def _cast_field(field: TextField | DecimalField, is_string: bool) -> Column:
    return field.fit(col(field.name), is_string)


@cache
def _field_error(field: TextField | DecimalField, is_string: bool) -> Column:
    value = col(field.name)
    is_missing = (
        value.isNull() | (value == NULL_LITERAL) if is_string else value.isNull()
    )
    is_invalid = _cast_field(field, is_string).isNull()
    return when(is_missing, error_struct(field.name, "null_value")).when(
        is_invalid, error_struct(field.name, field.misfit)
    )
