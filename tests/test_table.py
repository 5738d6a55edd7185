"""Tests that table writes are atomic and idempotent on replay."""

import json
import random
from dataclasses import replace
from pathlib import Path

import pytest

from spendcells.operators.checks import CheckFailed
from spendcells.operators.rows import create_literal_df
from spendcells.plans.catalog import register_external_table
from spendcells.sources import files
from spendcells.sources.keyed_table import MAX_FOLDERS_PER_PARTITION, KeyedTable
from spendcells.sources.table import Table
from tests.helpers import assert_same_rows, get_physical_plan, rows

SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "keyed"), SCHEMA, key=["key"])


@pytest.fixture
def given(spark):
    return lambda *values: create_literal_df(spark, values, SCHEMA)


def refuse(_rows) -> None:
    raise CheckFailed("audit", {"rows": "are wrong"})


def test_unwritten_table_is_empty(table):
    assert table.read().dtypes == [("key", "string"), ("value", "int")]
    assert rows(table.read()) == []
    with pytest.raises(FileNotFoundError):
        table.require_written()


def test_replace_preserves_snapshot_for_existing_readers(table, given):
    table.replace(given(("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("key", "value + 1 AS value"))
    assert (rows(snapshot_df), rows(table.read())) == ([("a", 1)], [("a", 2)])


@pytest.mark.parametrize(
    "write", [Table.replace, Table.append, KeyedTable.append, KeyedTable.upsert]
)
def test_failed_audit_leaves_table_unchanged(keyed, given, write):
    keyed.replace(given(("a", 1)))
    with pytest.raises(CheckFailed):
        write(keyed, given(("a", 2)), "second", refuse)
    assert rows(keyed.read()) == [("a", 1)]
    assert keyed.labels() == set()


def test_audit_receives_post_write_table_state(keyed, given):
    keyed.replace(given(("a", 1), ("b", 1)))
    audited_rows = []
    keyed.upsert(given(("a", 2)), audit=lambda df: audited_rows.extend(rows(df)))
    assert audited_rows == [("a", 2), ("b", 1)]


def test_append_is_idempotent_per_label_until_table_is_replaced(table, given):
    table.append(given(("a", 1)), "monday")
    table.append(given(("b", 2)), "tuesday")
    assert rows(table.append(given(("a", 9)), "monday")) == [("a", 1)]
    assert (rows(table.read()), rows(table.read(["tuesday"]))) == (
        [("a", 1), ("b", 2)],
        [("b", 2)],
    )
    table.replace(given())
    table.append(given(("a", 9)), "monday")
    assert rows(table.read()) == [("a", 9)]


def test_upsert_is_idempotent_per_label(keyed, given):
    keyed.upsert(given(("b", 2)), "tuesday")
    keyed.upsert(given(("b", 9)), "tuesday")
    assert rows(keyed.read()) == [("b", 2)]


@pytest.mark.parametrize("label", ["../elsewhere", "..", "*"])
def test_rejects_path_traversal_and_globs_in_label(table, given, label):
    with pytest.raises(ValueError, match="label"):
        table.append(given(("a", 1)), label)


def test_upserts_match_reference_dict_and_are_read_without_join(keyed, given):
    rng, expected = random.Random(5), {}
    for step in range(18):
        batch = dict.fromkeys(
            rng.sample(["a", "b", "c", "d", None], rng.randrange(4)), step
        )
        keyed.upsert(given(*batch.items()))
        expected |= batch
    assert_same_rows(keyed.read().collect(), expected.items())
    assert "Join" not in get_physical_plan(keyed.read())
    lookup_keys_df = given((None, 0), ("a", 0), ("a", 0), ("z", 0))
    assert rows(keyed.lookup(lookup_keys_df)) == [
        (None, expected[None]),
        ("a", expected["a"]),
    ]


def test_update_rewrites_only_affected_partitions_and_can_empty_one(keyed, given):
    keyed = replace(keyed, partition_by=["key"])
    keyed.replace(given(("a/b=%", 1), ("a/b=%", 2), ("007", 3)))
    unaffected_files = keyed.lookup(given(("007", 0))).inputFiles()
    keyed.update(given(("a/b=%", 1)), given())
    assert (
        rows(keyed.read()) == [("007", 3)]
        and keyed.read().inputFiles() == unaffected_files
    )


def test_appends_are_compacted_and_consolidate_into_plain_parquet(spark, keyed, given):
    new_rows = [(f"{i:02d}", i) for i in range(MAX_FOLDERS_PER_PARTITION + 2)]
    for row in new_rows:
        keyed.append(given(row))
    assert len(keyed.folders()) == 2
    (folder,) = keyed.consolidate().values()
    assert rows(spark.read.parquet(folder)) == new_rows
    assert set(keyed.unused_folders()) == set(
        map(str, Path(keyed.path).glob("write=*"))
    ) - {folder}


def test_retention_deletes_only_own_superseded_folders_not_exposed_to_catalog(
    keyed, given
):
    keyed.upsert(given(("a", 0)))
    table_with_retention = replace(keyed, keep_versions=2)
    table_with_retention.upsert(given(("a", 1)))
    table_with_retention.consolidate()
    for value in range(2, 6):
        table_with_retention.upsert(given(("a", value)))
    assert rows(keyed.spark.read.parquet(keyed.path), "value") == [
        (0,),
        (1,),
        (4,),
        (5,),
    ]


def test_write_does_not_list_full_commit_history(table, keyed, given, monkeypatch):
    keyed.replace(given(("a", 1)))
    first_version = keyed.version()
    for number in range(2, 2_001):
        Path(keyed.path, f"_published/{number}").write_text(
            json.dumps(first_version._replace(number=number))
        )
        Path(table.path, f"_published/1-appends/batch-{number}/write={number}").mkdir(
            parents=True
        )

    accessed_paths = []
    for name in ("exists", "glob", "list_names"):

        def record_access(spark, path, original=getattr(files, name)):
            result = original(spark, path)
            accessed_paths.extend(result if isinstance(result, list) else [path])
            return result

        monkeypatch.setattr(files, name, record_access)
    keyed.append(table.append(keyed.lookup(given(("a", 0))), "next").replace("a", "b"))
    assert len(accessed_paths) < 100
    assert (keyed.version().number, rows(keyed.read())) == (2_001, [("a", 1), ("b", 1)])


def test_schema_and_format_changes_propagate_to_readers_and_catalog(
    spark, table, given
):
    evolved_table = replace(table, schema=f"{SCHEMA}, note string")
    for writer in (table, replace(evolved_table, format="orc")):
        writer.replace(given(("a", 1)).selectExpr("*", "'new' AS note"))
        register_external_table(
            writer, "default.reshaped", f"{table.path}/{table.folders()[0]}"
        )
    evolved_table.append(evolved_table.read())
    assert (
        rows(spark.table("default.reshaped")) * 2
        == rows(evolved_table.read())
        == [("a", 1, "new")] * 2
    )
    assert all(name.endswith(".orc") for name in evolved_table.read().inputFiles())


def test_register_external_table_does_not_drop_managed_table(spark, table, given):
    given(("theirs", 1)).write.saveAsTable("default.managed")
    with pytest.raises(FileExistsError, match="not an external table"):
        register_external_table(table, "default.managed", table.path)
    assert rows(spark.table("default.managed")) == [("theirs", 1)]


@pytest.mark.parametrize("write", [Table.replace, Table.append, KeyedTable.append])
def test_write_is_not_committed_on_concurrent_write_conflict(keyed, given, write):
    with pytest.raises(FileExistsError, match="another run"):
        write(
            keyed, given(("slow", 1)), audit=lambda _: keyed.append(given(("fast", 2)))
        )
    assert rows(keyed.read()) == [("fast", 2)]
