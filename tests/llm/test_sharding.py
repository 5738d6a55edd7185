import zlib
from collections import Counter, defaultdict

from spendcells.llm.queries import document_shards
from spendcells.llm.sharding import plan_shards, assign_least_loaded, write_shards
from tests.helpers import rows
from tests.llm.helpers import (
    doc,
    create_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)


def get_shard_sizes(plan_df) -> list[int]:
    """Assert that each shard's slots are contiguous and return the shard sizes in ascending order."""
    slots, sizes = defaultdict(list), Counter()
    for shard, slot, size in rows(plan_df, "shard", "slot", "size"):
        slots[shard].append(slot)
        sizes[shard] += size
    assert all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots.values()
    )
    return sorted(sizes.values())


def test_assigns_each_size_to_least_loaded_shard():
    assert assign_least_loaded([7, 5, 4, 3, 3], [0, 0]) == [0, 1, 1, 0, 1]
    assert assign_least_loaded([1, 1, 1], [5, 0, 0], favoured=2) == [2, 1, 2]


def test_groups_are_scheduled_by_total_size(spark):
    texts = ["aa", "aa", "aa", "bbbbbb", "cccc", "ddd"]
    plan_df = plan_shards(create_documents_df(spark, map(doc, range(6), texts)), 2)
    assert rows(plan_df, "doc_id", "shard") == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 1),
        (5, 0),
    ]


def test_shards_are_balanced_and_duplicate_texts_are_colocated(spark, medium_data):
    texts = dict(
        spark.read.parquet(f"{medium_data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    result_df = document_shards(spark, medium_data)
    shard_by_text = {}
    for row in result_df.collect():
        text = texts.pop(row.doc_id).encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (
            len(text) + 1,
            zlib.crc32(text),
            "bytes",
            None,
        )
        assert shard_by_text.setdefault(text, row.shard) == row.shard
    sizes = get_shard_sizes(result_df)
    assert not texts and len(sizes) == 8 and sizes[-1] < 1.001 * sizes[0]


def test_parallel_scheduling_balances_remaining_shards_with_oversized_group(spark):
    documents = [
        doc(n, "copy" * 10 if n % 3 == 0 else str(n) * (n % 17 + 1))
        for n in range(9_000)
    ]
    *other_sizes, largest_size = get_shard_sizes(
        plan_shards(create_documents_df(spark, documents), 4)
    )
    assert largest_size == 3_000 * 41 and other_sizes[-1] < 1.002 * other_sizes[0]


def test_edge_case_rows_are_written_once_to_planned_shard_and_slot(spark, tmp_path):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_documents())
    )
    plan_df = plan_shards(docs_df, 3)
    assert sum(get_shard_sizes(plan_df)) == sum(
        len((row[1] or "").encode()) + 1 for row in make_edge_case_documents()
    )
    assert rows(plan_df.where("doc_id = 9001"), "size", "text_crc32") == [(1, 0)]
    write_shards(docs_df, plan_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(written_df, "doc_id", "text", "size") == rows(
        docs_df, "doc_id", "text", "size"
    )
    assert rows(written_df, "doc_id", "shard", "slot") == rows(
        plan_df, "doc_id", "shard", "slot"
    )


def test_empty_input_returns_empty_plan(spark):
    assert plan_shards(create_documents_df(spark, []), 8).count() == 0
