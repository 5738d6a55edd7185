"""Tests for column expressions against pure-Python references. The malformed values are synthetic."""

import csv
import hashlib
import random
import re
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

from pyspark.sql.functions import col, current_timestamp

from spendcells.functions.dates import (
    epoch_seconds,
    to_utc_ntz,
    timestamp_ntz,
    month_index,
    month_from_index,
    parse_day,
)
from spendcells.functions.delimited import split_fields
from spendcells.functions.numbers import money_ratio, parse_decimal, rounded_ratio
from spendcells.functions.text import canonical_label, normalize_label, row_hash
from spendcells.operators.rows import create_literal_df
from spendcells.schema import AMOUNT_TYPE, CATEGORIES, MONEY_TYPE


def evaluate(spark, expression, values, data_type="string") -> list:
    df = create_literal_df(spark, enumerate(values), f"place int, value {data_type}")
    return [
        result
        for _, result in sorted(df.select("place", expression(col("value"))).collect())
    ]


def assert_evaluates_to(spark, expression, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, expression, cases))) == cases


def reference_parse_amount(text: str) -> Decimal | None:
    if not re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII):
        return None
    value = Decimal(text)
    return (
        value.quantize(Decimal("0.01"), ROUND_HALF_UP)
        if value.copy_abs() < Decimal("9999999999.995")
        else None
    )


def test_parse_decimal_rounds_half_away_from_zero(spark):
    cases = {
        " 12.345 ": "12.35",
        "-0.005": "-0.01",
        "1e3": "1000",
        "12.": "12",
        "+.5": "0.5",
        "\t7\r\n": "7",
    }
    cases |= {
        "0e50": "0",
        "1e-99999": "0",
        "9999999999.994": "9999999999.99",
        "0" * 60 + "1": "1",
    }
    assert_evaluates_to(
        spark,
        lambda text: parse_decimal(text, AMOUNT_TYPE),
        {text: Decimal(n) for text, n in cases.items()},
    )


def test_parse_decimal_returns_null_for_invalid_or_overflowing_values(spark):
    texts = [
        None,
        "",
        "NA",
        "NaN",
        "Infinity",
        "$5",
        "1,200.50",
        "1 2",
        ".",
        "1e",
        "5d",
        "0x10",
        "٣",
        "5\xa0",
        "5\0",
    ]
    texts += ["9999999999.995", "1e10", "1e999999999"]
    assert_evaluates_to(
        spark, lambda text: parse_decimal(text, AMOUNT_TYPE), dict.fromkeys(texts)
    )


def test_parse_decimal_matches_python_on_random_text(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("00014599..eE+- ", k=rng.randint(1, 12)))
        for _ in range(20_000)
    ]
    assert_evaluates_to(
        spark,
        lambda text: parse_decimal(text, AMOUNT_TYPE),
        {text: reference_parse_amount(text) for text in texts},
    )


def test_money_ratios_are_exact(spark):
    rng = random.Random(2)
    cents = [
        (rng.randint(-(10**n), 10**n), rng.randint(1, 10**m))
        for n in (2, 8, 14)
        for m in (1, 8, 14) * 100
    ]
    # Exact ties, plus a quotient just below a tie that double rounding would incorrectly round up.
    cents += [(1, 2_000_000), (1, -2_000_000), (10**8, 2 * 10**14 + 1)]
    amounts = [[Decimal(value).scaleb(-2) for value in pair] for pair in cents]
    with localcontext(prec=60):
        expected = [
            (numerator / denominator).quantize(Decimal("1e-6"), ROUND_HALF_UP)
            for numerator, denominator in amounts
        ]

    def divide(ratio_fn, pairs):
        return evaluate(
            spark,
            lambda pair: ratio_fn(pair[0], pair[1]),
            pairs,
            f"array<{MONEY_TYPE}>",
        )

    assert divide(rounded_ratio, amounts) == expected
    assert divide(money_ratio, amounts) == [float(Fraction(*pair)) for pair in cents]
    assert divide(rounded_ratio, [[1, 0]]) == divide(money_ratio, [[1, 0]]) == [None]


def test_parse_day_accepts_only_valid_dates_in_strict_iso_format(spark):
    valid_dates = {
        text: date.fromisoformat(text)
        for text in ("2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31")
    }
    invalid_dates = [
        None,
        "",
        "2025-02-29",
        "2025-13-01",
        "2025-1-5",
        "2025-01",
        " 2025-01-01",
        "2025-01-01\n",
        "0000-01-01",
    ]
    assert_evaluates_to(spark, parse_day, valid_dates | dict.fromkeys(invalid_dates))


def test_month_index_increments_across_year_boundary(spark):
    cases = {"2024-12": "2025-01", "2025-01": "2025-02", "0999-11": "0999-12"}
    assert_evaluates_to(
        spark, lambda month: month_from_index(month_index(month) + 1), cases
    )


def test_timestamps_are_independent_of_session_time_zone(spark):
    dst_gap_time = "2025-03-09 02:30:00"
    seconds, now = (
        spark.range(1)
        .select(
            epoch_seconds(timestamp_ntz(dst_gap_time)), to_utc_ntz(current_timestamp())
        )
        .first()
    )
    assert (
        seconds == datetime.fromisoformat(dst_gap_time).replace(tzinfo=UTC).timestamp()
    )
    assert abs(now.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=5)


def test_canonical_label_ignores_only_ascii_case_and_surrounding_spaces(spark):
    known_labels = {"Fuel": "Fuel", "  fUEL ": "Fuel", "DINING": "Dining"}
    unknown_labels = [None, "", "\tFuel", "Fuel\xa0", "Fu el", "dınıng", "Grocerieſ"]
    assert_evaluates_to(
        spark,
        lambda text: canonical_label(text, CATEGORIES),
        known_labels | dict.fromkeys(unknown_labels),
    )


def test_normalize_label_treats_only_spaces_as_word_boundaries(spark):
    cases = {
        " pet  CARE ": "Pet  Care",
        "E-TICKETS": "E-tickets",
        "\tFUEL": "\tfuel",
        "éPICERIE": "Épicerie",
    }
    assert_evaluates_to(
        spark, normalize_label, cases | {"a\xa0B": "A\xa0b", "  ": "", None: None}
    )


def test_row_hash_avoids_delimiter_and_null_collisions_only_in_unambiguous_mode(spark):
    df = create_literal_df(
        spark,
        [("a||b", "é"), ("a", "b||é"), (None, "x"), ("", "x")],
        "left string, right string",
    )
    hashes = df.select(
        row_hash(df.columns), row_hash(df.columns, unambiguous=True)
    ).collect()
    expected = {
        hashlib.sha256(text.encode()).hexdigest() for text in ("a||b||é", "||x")
    }
    assert {default_hash for default_hash, _ in hashes} == expected
    assert len({unambiguous_hash for _, unambiguous_hash in hashes}) == 4


def test_split_fields_matches_csv_module(spark):
    rng = random.Random(3)

    def generate_field() -> str:
        text = "".join(rng.choices('ab ,"\\é😀', k=rng.randrange(4)))
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set(',"') or rng.random() < 0.3
            else text
        )

    lines = [
        ",".join(generate_field() for _ in range(rng.randint(2, 5)))
        for _ in range(2000)
    ]
    lines.append('"' + 'long"",' * 10_000 + '",x')
    assert evaluate(spark, split_fields, lines) == list(csv.reader(lines))
