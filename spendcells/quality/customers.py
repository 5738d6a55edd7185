"""Data quality checks for the customer master and for incoming customer files before they are merged."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit, struct, when

from spendcells.functions.numbers import to_money
from spendcells.operators.checks import value_counts
from spendcells.operators.compare import count_differences
from spendcells.operators.rows import create_literal_df
from spendcells.plans.layers import load_customers, load_gold
from spendcells.quality.expectations import DEFAULT_EXPECTATIONS, Expectations
from spendcells.schema import CUSTOMER_ATTRIBUTES, CUSTOMER_COLUMNS
from spendcells.sources.inputs import (
    nullify_empty_strings,
    read_input,
    read_normalized_input,
)


def check_attribute_distribution(
    customers: DataFrame, expectations: Expectations = DEFAULT_EXPECTATIONS
) -> DataFrame:
    """Return the actual and expected customer count per attribute value, and whether it is within tolerance."""
    zero_counts = [("card_type", card_type, 0) for card_type in expectations.card_types]
    counts = (
        value_counts(customers, CUSTOMER_ATTRIBUTES, "attribute", "attribute_value")
        .union(
            create_literal_df(
                customers.sparkSession,
                zero_counts,
                "attribute string, value string, count bigint",
            )
        )
        .groupBy("attribute", "attribute_value")
        .agg(F.sum("count").alias("customers"))
        .withColumns(
            {
                "everyone": customers.agg(count("*")).scalar(),
                "part": _expected_fraction(expectations),
            }
        )
    )
    # Scale both sides by the denominator so the comparison is exact at the tolerance boundary.
    scaled_expected = col("everyone") * col("part.numerator")
    scaled_deviation = F.abs(
        col("customers") * col("part.denominator") - scaled_expected
    )
    return counts.select(
        "attribute",
        "attribute_value",
        "customers",
        (scaled_expected / col("part.denominator")).alias("expected"),
        (
            scaled_deviation * expectations.mix_tolerance.denominator
            <= scaled_expected * expectations.mix_tolerance.numerator
        ).alias("passed"),
    )


def find_id_coverage_errors(
    customers: DataFrame, expectations: Expectations = DEFAULT_EXPECTATIONS
) -> DataFrame:
    """Return the ids that are 'missing' or 'unexpected' relative to the contiguous range 0..n-1 for n customers."""
    id_range = customers.sparkSession.range(customers.count())
    expected_ids = id_range.select(
        format_string(expectations.id_format, "id").alias("customer_id")
    )
    problem = when(col("expected") > col("present"), "missing").otherwise("unexpected")
    differences = count_differences(
        expected_ids, customers.select("customer_id"), "expected", "present"
    )
    return differences.select("customer_id", problem.alias("problem"))


def diff_customer_rows(master: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the customer rows whose occurrence counts differ between the master and the incoming data."""
    dfs = [df.select(*CUSTOMER_COLUMNS) for df in (master, incoming)]
    return count_differences(*dfs, "master_copies", "refresh_copies")


def find_join_fanout(gold: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return Gold customers without exactly one incoming row, and how a join would change their cells and spend."""
    totals = gold.groupBy("customer_id").agg(
        count("*").alias("cells"), F.sum("spend").alias("spend")
    )
    match_counts = incoming.groupBy("customer_id").agg(count("*").alias("matches"))
    matches = col("matches")
    return (
        totals.join(match_counts, "customer_id", "left")
        .fillna(0, ["matches"])
        .where(matches != 1)
        .select(
            "customer_id",
            "matches",
            "cells",
            (col("cells") * matches).alias("joined_cells"),
            to_money(col("spend") * (matches - 1)).alias("spend_error"),
        )
    )


def customer_attribute_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the distribution of customers by city, card type and age band against expectations."""
    return check_attribute_distribution(
        nullify_empty_strings(load_customers(spark, data_dir))
    )


def customer_id_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the master's ids with the expected contiguous range, in both directions."""
    return find_id_coverage_errors(load_customers(spark, data_dir))


def customer_file_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the incoming customer file with the master in both directions, counting duplicate rows."""
    master = read_normalized_input(spark, data_dir, "card_customers")
    return diff_customer_rows(
        master, read_normalized_input(spark, data_dir, "customer_refresh")
    )


def enrichment_fanout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the cells and spend that would be dropped or duplicated by joining Gold to the incoming customer file."""
    return find_join_fanout(
        load_gold(spark, data_dir), read_input(spark, data_dir, "customer_refresh")
    )


def _expected_fraction(expectations: Expectations) -> Column:
    """Return the fraction of all customers expected to have each row's attribute value."""

    def to_struct(fraction: Fraction) -> Column:
        return struct(
            lit(fraction.numerator).alias("numerator"),
            lit(fraction.denominator).alias("denominator"),
        )

    attribute = col("attribute")
    expected_share = when(
        attribute == "city", to_struct(Fraction(1, expectations.cities))
    )
    expected_share = expected_share.when(
        attribute == "age_band", to_struct(Fraction(1, expectations.age_bands))
    )
    for card_type, share in expectations.card_types.items():
        expected_share = expected_share.when(
            col("attribute_value") == card_type, to_struct(share)
        )
    return expected_share.otherwise(to_struct(Fraction(0)))
