from collections import Counter

import pytest

from spendcells.llm.mixing import MixConfig, cyclic_weights, mix_sources, plan_mix
from spendcells.llm.queries import source_mix
from tests.helpers import get_physical_plan, rows
from tests.llm.helpers import (
    doc,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)


def weights(spark, **source_weights):
    return table(spark, "source string, weight double", source_weights.items())


def reference_mixing_targets(
    sizes: dict, source_weights: dict, volume: float, max_epochs: int
) -> dict:
    """Compute reference targets by repeatedly capping sources at their epoch limit and redistributing the excess."""
    capped: dict = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining_budget = volume * sum(sizes.values()) - sum(capped.values())
        allocations = {
            source: remaining_budget
            * source_weights[source]
            / sum(map(source_weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if allocations[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


def test_excess_budget_of_small_sources_is_redistributed(spark):
    lengths = [("a", 10), ("b", 15), ("b", 15), ("c", 20), ("c", 20), ("c", 20)]
    doc_rows = [
        doc(i, generate_text(i, length), source)
        for i, (source, length) in enumerate(lengths)
    ]
    plan_df = plan_mix(
        create_documents_df(spark, doc_rows),
        weights(spark, a=3, b=2, c=1),
        MixConfig(1.5, 2),
    )
    assert rows(plan_df.groupBy("source_size", "target").sum("taken")) == [
        (10, 20, 20),
        (30, 60, 60),
        (60, 70, 70),
    ]
    assert rows(plan_df.where("source_size = 60"), "taken") == [(20,), (20,), (30,)]


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs_df = create_documents_df(
        spark,
        [
            doc(n, "x", source)
            for n, source in enumerate(["😀", None, "a", "Z", "￮", "", "a"])
        ],
    )
    assert dict(cyclic_weights(docs_df, (3, 1, 2)).collect()) == {
        "": 3,
        "Z": 1,
        "a": 2,
        "￮": 3,
        "😀": 1,
        None: 2,
    }


def test_every_source_meets_its_target_word_count(spark, medium_data):
    docs_by_id = {
        row.doc_id: row
        for row in spark.read.parquet(f"{medium_data}/documents.parquet").collect()
    }
    sizes, sampled_words = Counter(), Counter()
    for row in docs_by_id.values():
        sizes[row.source] += len(split_words(row.text))
    targets = reference_mixing_targets(
        sizes,
        {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted(sizes))},
        1.5,
        2,
    )
    result_df = source_mix(spark, medium_data)
    for row in result_df.collect():
        input_doc = docs_by_id.pop(row.doc_id)
        assert (row.size, row.source_size) == (
            len(split_words(input_doc.text)),
            sizes[input_doc.source],
        )
        assert (
            row.target == pytest.approx(targets[input_doc.source], rel=1e-12)
            and 0 <= row.taken <= 2 * row.size
        )
        sampled_words[input_doc.source] += row.taken
    assert not docs_by_id and all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert "Python" not in get_physical_plan(
        result_df
    ) and "SinglePartition" not in get_physical_plan(result_df)


def test_last_document_is_truncated_at_word_boundary_preserving_whitespace(spark):
    docs_df = create_documents_df(spark, [doc(1, " 😀a\tb\n\nc d ")])
    mixed_df = mix_sources(docs_df, weights(spark, web=1), MixConfig(1.75, 2))
    assert rows(mixed_df, "text", "n_chars") == [
        (" 😀a\tb\n\nc", 8),
        (" 😀a\tb\n\nc d ", 11),
    ]


def test_sources_without_positive_weight_get_zero_and_others_are_capped_at_epoch_limit(
    spark,
):
    docs_df = create_documents_df(
        spark, [doc(n, "a b c d", source) for n, source in enumerate("wxyz")]
    )
    plan_df = plan_mix(docs_df, weights(spark, w=1, x=0, y=-1), MixConfig(5, 3))
    assert rows(plan_df, "doc_id", "target", "taken") == [
        (0, 12, 12),
        (1, 0, 0),
        (2, 0, 0),
        (3, 0, 0),
    ]


def test_edge_case_mix_is_independent_of_partitioning_and_extra_columns(
    spark, configure
):
    docs_df = create_documents_df(spark, make_edge_case_documents())
    weights_df = cyclic_weights(docs_df, (3, 1, 2))
    config = MixConfig(1.5, 2)
    plan_rows = rows(plan_mix(docs_df, weights_df, config).drop("row_key"))
    assert len(plan_rows) == len(make_edge_case_documents())

    configure({"spark.sql.shuffle.partitions": "9"})
    wide_df = with_conflicting_columns(docs_df).repartition(5)
    assert rows(plan_mix(wide_df, weights_df, config).drop("row_key")) == plan_rows
    mixed_df = mix_sources(wide_df, weights_df, config)
    assert mixed_df.columns == wide_df.columns
    assert sum(len(split_words(row.text)) for row in mixed_df.collect()) == sum(
        row[-1] for row in plan_rows
    )


def test_empty_input_returns_empty_mix(spark):
    docs_df = create_documents_df(spark, [])
    assert mix_sources(docs_df, cyclic_weights(docs_df, (1,))).count() == 0
