"""Tests for the generic operators: correctness against plain Python, and partition balance under key skew."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from spendcells.operators.checks import (
    CheckFailed,
    key_totals,
    require_equal,
    require_zero,
)
from spendcells.operators.compare import count_differences, pair_changes
from spendcells.operators.conform import (
    DecimalField,
    TextField,
    conform_to_schema,
    validation_errors,
)
from spendcells.operators.dedupe import first_per_key, flag_first
from spendcells.operators.hot_keys import find_hot_keys
from spendcells.operators.joins import join_null_safe, join_skewed, repeated_join
from spendcells.operators.parallel import run_in_parallel
from spendcells.operators.ranking import (
    argmax_label,
    top_n_per_group,
    with_global_row_number,
)
from spendcells.operators.rows import expand_ranges, create_literal_df
from spendcells.sources.scratch import materialize
from tests.helpers import largest_partition_fraction, get_physical_plan, rows


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows in 16 partitions: a third with key 0, a sixth with a null key, the rest evenly distributed."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id") % 997)
    return materialize(spark.range(0, 60_000, 1, 16).withColumn("key", key))


@pytest.fixture
def dimension(spark):
    return spark.range(900).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )


def test_first_per_key_keeps_smallest_row_with_nulls_first(spark):
    data = [("a", 2), ("a", 1), ("a", 1), ("b", 5), ("b", None), (None, 9), (None, 3)]
    df = create_literal_df(spark, data, "key string, value int").repartition(3)
    assert rows(first_per_key(df, ["key"], ["value"])) == [
        (None, 3),
        ("a", 1),
        ("b", None),
    ]


def test_first_per_key_applies_group_limit_before_its_only_shuffle(skewed):
    _, pre_shuffle_plan = get_physical_plan(
        first_per_key(skewed, ["key"], ["id"])
    ).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_flag_first_flags_only_one_exact_duplicate(spark):
    df = create_literal_df(
        spark,
        [("a", 1)] * 5 + [("a", 2), (None, 4), (None, 3)],
        "key string, value int",
    ).repartition(4)
    flagged_rows = rows(flag_first(df, ["key"], ["value"], "wins"))
    assert len(flagged_rows) == 8
    assert [row for row in flagged_rows if row[2]] == [(None, 3, True), ("a", 1, True)]


def test_flag_first_avoids_partition_skew_on_hot_key(skewed, no_broadcast):
    flagged_df = flag_first(skewed, ["key"], ["id"], "wins")
    assert rows(flagged_df.where("wins"), "key", "id") == rows(
        skewed.groupBy("key").agg(F.min("id"))
    )
    assert largest_partition_fraction(flagged_df.where(~col("wins"))) < 0.25


def test_find_hot_keys_returns_only_skewed_keys(skewed, no_broadcast):
    salt_buckets = find_hot_keys(skewed, "key")
    assert set(salt_buckets) == {0, None}
    assert salt_buckets[0] > salt_buckets[None] > 1
    assert find_hot_keys(skewed, "id") == find_hot_keys(skewed.limit(0), "key") == {}


def test_find_hot_keys_does_not_collect_non_hot_keys_to_driver(
    spark, no_broadcast, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    original_collect = dataframe_cls.collect
    collected_rows = []

    def spy_collect(df):
        collected_rows.extend(result := original_collect(df))
        return result

    monkeypatch.setattr(dataframe_cls, "collect", spy_collect)
    assert find_hot_keys(spark.range(200_000), "id") == {}
    assert collected_rows == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, dimension, no_broadcast, how):
    dim_with_duplicates = dimension.union(dimension.where("key < 2"))
    assert rows(join_skewed(skewed, dim_with_duplicates, "key", how)) == rows(
        skewed.join(dim_with_duplicates, "key", how)
    )


def test_salted_join_distributes_hot_keys_across_partitions(
    skewed, dimension, no_broadcast
):
    assert largest_partition_fraction(skewed.join(dimension, "key", "left")) > 1 / 3
    assert (
        largest_partition_fraction(join_skewed(skewed, dimension, "key", "left")) < 0.25
    )


def test_dimension_is_broadcast_only_within_broadcast_threshold(
    skewed, dimension, configure
):
    assert "SortMergeJoin" not in get_physical_plan(
        join_skewed(skewed, dimension, "key")
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "1000"})
    assert "SortMergeJoin" in get_physical_plan(join_skewed(skewed, dimension, "key"))


def test_repeated_join_shuffles_fact_table_only_once(skewed, dimension, no_broadcast):
    with repeated_join(skewed, "key") as join:
        assert rows(join(dimension)) == rows(skewed.join(dimension, "key"))
        second_join_df = join(dimension.where("key < 500"))
        assert len(second_join_df.collect()) == skewed.where("key < 500").count()
        plan_above_cache_scan, _ = get_physical_plan(second_join_df).split(
            "InMemoryTableScan", 1
        )
    assert (
        "ShuffledHashJoin" in plan_above_cache_scan
        and "Exchange" not in plan_above_cache_scan
    )


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_literal_df(
        spark, [(None, 1), ("a", 2), ("b", 3)], "key string, left int"
    )
    right_df = create_literal_df(spark, [(None, 7), ("a", 1)], "key string, right int")
    assert rows(join_null_safe(left_df, right_df, ["key"])) == [
        (None, 1, 7),
        ("a", 2, 1),
    ]
    unmatched_df = join_null_safe(
        left_df, right_df, ["key"], "left_anti", col("left") < col("right")
    )
    assert rows(unmatched_df) == [("a", 2), ("b", 3)]


def test_global_row_numbers_follow_sort_order_across_partitions(skewed, no_broadcast):
    numbered_df = with_global_row_number(skewed, [col("key"), col("id")], "position")
    expected = [
        (position, *row) for position, row in enumerate(rows(skewed, "key", "id"), 1)
    ]
    assert rows(numbered_df, "position", "key", "id") == expected


def test_argmax_label_breaks_ties_by_name_and_ignores_null_scores(spark):
    data = [(1, "b", -1), (1, "c", -1), (1, "d", -2), (1, "a", None), (2, "a", None)]
    df = create_literal_df(spark, data, "group int, label string, score int")
    assert rows(
        df.groupBy("group").agg(argmax_label("label", col("score")).alias("best"))
    ) == [(1, "b"), (2, None)]


def test_top_n_per_group_matches_python_sort(spark):
    values = random.Random(4).sample(range(1000), 200)
    df = create_literal_df(
        spark, [(value % 3, value) for value in values], "group int, value int"
    ).repartition(5)
    expected = [
        (group, rank, value)
        for group in range(3)
        for rank, value in enumerate(
            sorted((v for v in values if v % 3 == group), reverse=True)[:4], 1
        )
    ]
    assert (
        rows(
            top_n_per_group(df, ["group"], [desc("value")], 4, "rank"),
            "group",
            "rank",
            "value",
        )
        == expected
    )


def test_expand_ranges_handles_ranges_spanning_multiple_chunks(spark):
    df = create_literal_df(
        spark, [("a", 3, 9), ("b", 5, 5)], "name string, first bigint, last bigint"
    )
    assert rows(expand_ranges(df, "first", "last", "n", piece=3)) == [
        *[("a", n) for n in range(3, 10)],
        ("b", 5),
    ]


def test_count_differences_counts_duplicates_in_both_directions(spark):
    left_df = create_literal_df(
        spark, [("a",), ("a",), ("b",), (None,)], "value string"
    )
    right_df = create_literal_df(spark, [("a",), ("c",), (None,)], "value string")
    assert rows(count_differences(left_df, right_df, "left", "right")) == [
        ("a", 2, 1),
        ("b", 1, 0),
        ("c", 0, 1),
    ]


def test_pair_changes_matches_by_key_and_drops_unchanged_rows(spark):
    old_rows = [("same", None, True), ("changed", None, True), ("gone", 1, True)]
    new_rows = [("same", None, False), ("changed", 2, False), (None, 3, False)]
    changes_df = pair_changes(
        create_literal_df(spark, old_rows + new_rows, "key string, n int, was boolean"),
        ["key"],
        ["n"],
        col("was"),
    )
    assert rows(changes_df, "key", "change_type") == [
        (None, "insert"),
        ("changed", "update"),
        ("gone", "delete"),
    ]


def test_schema_validation_reports_error_type_per_field(spark):
    target_schema = (TextField("code", 2), DecimalField("size", "decimal(2,0)", "int"))
    data = [(1, "😀é", " 2.5 "), (2, "ab ", "99.5"), (3, "NULL", None), (4, "a", "\t1")]
    df = create_literal_df(spark, data, "n int, code string, size string")
    assert rows(
        df.select(
            "n",
            *[
                error["fault"].alias(f"f{n}")
                for n, error in enumerate(validation_errors(df, target_schema))
            ],
        )
    ) == [
        (1, None, None),
        (2, "too_long", "bad_number"),
        (3, "null_value", "null_value"),
        (4, None, "bad_number"),
    ]
    assert rows(conform_to_schema(df, target_schema))[0] == (1, "😀é", 3)


def test_key_totals_counts_null_as_a_key(spark):
    df = create_literal_df(
        spark, [("a",), ("a",), ("a",), (None,), (None,), ("b",)], "key string"
    )
    assert rows(
        key_totals(df, ["key"]), "rows", "distinct_keys", "repeated_keys", "extra_rows"
    ) == [(6, 3, 2, 3)]
    assert rows(key_totals(df.limit(0), ["key"])) == [(0, 0, 0, 0)]


def test_failed_check_reports_all_failures():
    with pytest.raises(
        CheckFailed, match="rows is 1, expected 2; spend is 5, expected 6"
    ) as exc_info:
        require_equal(
            "load",
            {"rows": 1, "files": 1, "spend": Decimal(5)},
            {"rows": 2, "files": 1, "spend": 6},
        )
    assert list(exc_info.value.failures) == ["rows", "spend"]


def test_run_in_parallel_preserves_result_order_and_propagates_errors(spark):
    assert run_in_parallel(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(CheckFailed):
        run_in_parallel(
            spark, spark.range(3).count, lambda: require_zero("second", rows=1)
        )
