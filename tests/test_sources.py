"""Tests for CSV I/O, locks and scratch storage. The malformed values are synthetic."""

import random
from types import SimpleNamespace

import pytest

from spendcells.operators.rows import create_literal_df
from spendcells.sources import files
from spendcells.sources.csv_files import publish_folder, read_csv, read_lines, write_csv
from spendcells.sources.scratch import (
    materialize,
    scratch,
    get_shared_folder,
    get_work_folder,
)
from tests.helpers import assert_same_rows, rows, write_csv_file

SCHEMA = "a string, b string, c string"


@pytest.mark.parametrize(
    "alphabet",
    ['ab ,"\\#\t\xa0é😀\ufeff', 'a ,"\\\n\r'],
    ids=["one line", "line breaks"],
)
def test_csv_round_trip_preserves_strings(spark, tmp_path, alphabet):
    rng = random.Random(6)
    input_rows = [
        tuple("".join(rng.choices(alphabet, k=rng.randrange(5))) or None for _ in "abc")
        for _ in range(5000)
    ]
    input_rows += [
        ("NULL", "NA", "null"),
        ("a", "b", "c"),
        (None, None, None),
        (" ", None, "x" * 100_000),
    ]
    write_stats = write_csv(
        create_literal_df(spark, input_rows, SCHEMA),
        str(tmp_path / "csv"),
        rows_per_file=2000,
    )
    assert write_stats == {"rows": len(input_rows), "multiline": "\n" in alphabet}
    assert_same_rows(
        read_csv(
            spark, str(tmp_path / "csv"), SCHEMA, write_stats["multiline"]
        ).collect(),
        input_rows,
    )


def test_reads_external_csv_by_position_and_keeps_malformed_lines(spark, tmp_path):
    path = tmp_path / "foreign.csv"
    path.write_bytes(
        b'X,Y,Z\r\n 1 ,"",\r\n"say ""hi"", ok",2,3\r\nshort\r\n1,2,3,4\r\n'
    )
    assert rows(read_csv(spark, str(path), SCHEMA, malformed="bad")) == [
        (" 1 ", None, None, None),
        ("1", "2", "3", "1,2,3,4"),
        ('say "hi", ok', "2", "3", None),
        ("short", None, None, "short"),
    ]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    lines_by_file = {
        "large.csv": ["x" * (n % 7) for n in range(3000)],
        "é + 5%.csv": ["header", "", "é"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    expected = [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert rows(read_lines(spark, str(tmp_path))) == expected


def test_publish_folder_backs_up_previous_output(spark, tmp_path):
    write_csv_file(tmp_path / "target/old.csv", ["a"], [])
    write_csv_file(tmp_path / "staged/new.csv", ["a"], [])
    publish_folder(spark, str(tmp_path / "staged"), str(tmp_path / "target"))
    csv_paths = sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.rglob("*.csv")
    )
    assert csv_paths == ["staged-predecessor/old.csv", "target/new.csv"]


def test_publish_folder_rejects_target_with_unrelated_files(spark, tmp_path):
    write_csv_file(tmp_path / "target/notes.txt", ["a"], [])
    write_csv_file(tmp_path / "staged/new.csv", ["a"], [])
    with pytest.raises(FileExistsError, match="notes.txt"):
        publish_folder(spark, str(tmp_path / "staged"), str(tmp_path / "target"))
    assert files.list_names(spark, str(tmp_path / "target")) == ["notes.txt"]


def test_lock_is_exclusive_and_released_on_error(spark, tmp_path):
    lock_path = str(tmp_path / "lock")
    with pytest.raises(FileExistsError, match="another run"):
        with files.exclusive(spark, lock_path), files.exclusive(spark, lock_path):
            pytest.fail("two runs hold the lock")
    with files.exclusive(spark, lock_path):
        assert len(files.list_names(spark, lock_path)) == 1


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_relative_root_resolves_to_absolute_path(spark):
    assert get_work_folder(spark, "/data/lake/") == "/data/lake"
    assert get_work_folder(spark, "lake").startswith("file:/")


def test_scratch_files_are_deleted_even_on_error(spark):
    with pytest.raises(ZeroDivisionError), scratch(spark) as store:
        scratch_df = store(spark.range(3))
        result_df = materialize(scratch_df)
        raise ZeroDivisionError
    assert not any(files.exists(spark, path) for path in scratch_df.inputFiles())
    assert result_df.count() == 3
