"""Tests for loading on-disk files from a stage folder. The malformed lines are synthetic."""

from datetime import datetime
from decimal import Decimal
from uuid import uuid4

import pytest

from spendcells.operators.checks import CheckFailed, DrillStop, repeated_keys
from spendcells.schema import GOLD_COLUMNS
from spendcells.streaming.warehouse import get_streamed_table
from spendcells.warehouse.load import Warehouse
from spendcells.warehouse.publish import publish_gold
from spendcells.warehouse.questions import run_analytics_queries
from spendcells.warehouse.stage import Stage
from tests.helpers import create_input_df, build_gold_df, rows

HEADER_LINE = ",".join(GOLD_COLUMNS)


def make_cell_line(customer_id: str, city: str = "Town", spend: str = "5.00") -> str:
    return f"{customer_id},{city},Gold,18-25,2025-01,Fuel,1,{spend},5.00,1,1"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def upload(spark, tmp_path):
    """Return a function that writes a file to the stage folder and returns the stage."""
    folder = tmp_path / "stage"
    folder.mkdir()

    def stage_file(name: str, *lines: str) -> Stage:
        (folder / name).write_text(
            "\n".join([HEADER_LINE, *lines]) + "\n", encoding="utf-8"
        )
        return Stage.of_folder(spark, str(folder))

    return stage_file


def get_loaded_customer_ids(warehouse: Warehouse) -> list[str]:
    return [
        customer_id for (customer_id,) in rows(warehouse.table.read(), "customer_id")
    ]


def stop() -> None:
    raise DrillStop("rows are written but not logged")


def test_files_are_deduplicated_by_name_and_content(warehouse, upload):
    assert warehouse.load(upload("a.csv", make_cell_line("C1")))["new_rows"] == 1
    assert warehouse.load(upload("a.csv", make_cell_line("C1")))["new_rows"] == 0
    assert warehouse.load(upload("a.csv", make_cell_line("C2")))["new_rows"] == 1
    assert warehouse.load(upload("b.csv", make_cell_line("C2")))["new_rows"] == 1
    assert get_loaded_customer_ids(warehouse) == ["C1", "C2", "C2"]
    assert rows(repeated_keys(warehouse.log.read(), ["load_id"])) == []


def test_one_invalid_line_rejects_entire_file(warehouse, upload):
    invalid_lines = [
        "C2,short",
        make_cell_line("C2") + ",",
        make_cell_line("C2", "NULL"),
        make_cell_line("C2", '""'),
        make_cell_line("C2", "x" * 33),
    ]
    invalid_lines += [
        make_cell_line("C2", spend="1e12"),
        make_cell_line("C2", spend="NaN"),
    ]
    for i, line in enumerate(invalid_lines):
        upload(f"bad{i}.csv", make_cell_line("C1"), line)
    upload("only_header.csv")
    stage = upload("good.csv", make_cell_line("C3", '" A, ""B"" "', " 5.005 "))
    assert warehouse.load(stage) == {"new_rows": 1, "failed_files": len(invalid_lines)}
    assert rows(warehouse.table.read(), "city", "spend") == [
        (' A, "B" ', Decimal("5.01"))
    ]
    assert rows(warehouse.log.read().where("status = 'LOADED'"), "file_name") == [
        ("good.csv",),
        ("only_header.csv",),
    ]


@pytest.mark.parametrize("multiline", [False, True])
def test_folder_and_line_table_stages_produce_same_load_decisions(
    spark, upload, tmp_path, multiline
):
    contents = {
        "blank": [make_cell_line("C1"), "", make_cell_line("C2")],
        "late": [make_cell_line("C1"), make_cell_line("C2"), "short"],
        "good": [make_cell_line("C1")],
    }
    for name, file_lines in contents.items():
        upload(name, *file_lines)
    uploads = [
        (upload_id, name, "0", datetime(2025, 6, 1), None)
        for upload_id, name in enumerate(contents)
    ]
    lines = [
        (n, *line)
        for n, file_lines in enumerate(contents.values())
        for line in enumerate([HEADER_LINE, *file_lines], 1)
    ]
    for stage in (
        Stage.of_folder(spark, str(tmp_path / "stage"), multiline),
        Stage.of_lines(
            create_input_df(spark, "stage_uploads", uploads),
            create_input_df(spark, "stage_lines", lines),
        ),
    ):
        decisions = rows(
            stage.examine(create_input_df(spark, "load_log", [])).decisions,
            "file_name",
            "decision",
            "first_bad_line",
        )
        assert decisions == [
            ("blank", "failed", 3),
            ("good", "loaded", None),
            ("late", "failed", 4),
        ]


def test_multiline_load_preserves_quoted_newlines_and_line_numbers(
    warehouse, upload, tmp_path
):
    upload(
        "a.csv",
        make_cell_line("C1", '"a\r\n\n""b"') + "\r",
        make_cell_line("C2", '"c\nd"'),
    )
    warehouse.load(warehouse.stage(str(tmp_path / "stage"), multiline=True))
    assert rows(warehouse.table.read(), "line_no", "city") == [
        (2, 'a\r\n\n"b'),
        (5, "c\nd"),
    ]


def test_load_without_new_files_reads_no_lines(
    warehouse, upload, tmp_path, monkeypatch, no_broadcast
):
    warehouse.load(upload("a.csv", make_cell_line("C1")))
    monkeypatch.delattr("pyspark.sql.DataFrameReader.text")
    assert warehouse.load(warehouse.stage(str(tmp_path / "stage"))) == {
        "new_rows": 0,
        "failed_files": 0,
    }


def test_load_aborts_when_file_changes_after_listing(warehouse, upload):
    stale_stage = upload("a.csv", make_cell_line("C1"))
    upload("a.csv", make_cell_line("C1"), make_cell_line("C2"))
    with pytest.raises(CheckFailed, match="files_changed_meanwhile"):
        warehouse.load(stale_stage)
    assert rows(warehouse.log.read()) == []


def test_analytics_queries_combine_part_files_and_use_latest_export_per_month(
    warehouse, upload
):
    def get_categories() -> list[tuple]:
        return rows(
            run_analytics_queries(warehouse)["customer_category_share"],
            "merchant_category",
            "months_present",
        )

    export_id = uuid4()
    upload(
        f"part-00000-{export_id}-c000.csv", make_cell_line("C1"), make_cell_line("C1")
    )
    warehouse.load(
        upload(
            f"part-00001-{export_id}-c000.csv",
            make_cell_line("C1").replace("Fuel", "Travel"),
        )
    )
    assert get_categories() == [("Fuel", 1), ("Travel", 1)]
    warehouse.load(upload("again.csv", make_cell_line("C1").replace("Fuel", "Dining")))
    assert get_categories() == [("Dining", 1)]


def test_load_interrupted_before_logging_is_recovered_by_next_load(warehouse, upload):
    with pytest.raises(DrillStop):
        warehouse.load(upload("a.csv", make_cell_line("C1")), on_written=stop)
    assert (get_loaded_customer_ids(warehouse), rows(warehouse.log.read())) == (
        ["C1"],
        [],
    )
    warehouse.load(upload("b.csv", make_cell_line("C2")))
    assert get_loaded_customer_ids(warehouse) == ["C1", "C2"]
    assert rows(warehouse.log.read().where("status = 'LOADED'"), "file_name") == [
        ("a.csv",),
        ("b.csv",),
    ]


def test_load_interrupted_before_commit_can_be_retried(warehouse, upload, monkeypatch):
    stage = upload("a.csv", make_cell_line("C1"))
    with monkeypatch.context() as patch, pytest.raises(DrillStop):
        patch.setattr("spendcells.warehouse.load.require_equal", lambda *_: stop())
        warehouse.load(stage)
    assert get_loaded_customer_ids(warehouse) == []
    assert warehouse.load(stage)["new_rows"] == 1
    assert get_loaded_customer_ids(warehouse) == ["C1"]


def test_load_history_is_tracked_per_table(spark, warehouse, upload):
    stage = upload("a.csv", make_cell_line("C1"))
    warehouse.load(stage)
    assert Warehouse(spark, warehouse.root, "GOLD_SANDBOX").load(stage)["new_rows"] == 1


def test_publish_gold_quarantines_rejected_rows_and_replaces_previous_export(
    spark, warehouse
):
    gold_df = build_gold_df(
        spark, [("C1", "2025-01", "Fuel", 5), ("no share", "2025-01", "Fuel", 0)]
    )
    assert rows(publish_gold(gold_df, warehouse), "customer_id") == [("C1",)]
    rejected_df = spark.read.parquet(f"{warehouse.root}/refused_cells")
    assert rows(rejected_df, "customer_id", "column_name", "fault") == [
        ("no share", "spend_share", "null_value")
    ]
    assert rows(
        publish_gold(gold_df.replace("C1", "C2"), warehouse), "customer_id"
    ) == [("C2",)]


def test_reload_with_invalid_file_leaves_table_unchanged(warehouse, upload):
    warehouse.load(upload("a.csv", make_cell_line("C1")))
    upload("a.csv", make_cell_line("C2"))
    with pytest.raises(CheckFailed, match="refusing to reload"):
        warehouse.reload(upload("b.csv", "C3,short"))
    assert get_loaded_customer_ids(warehouse) == ["C1"]
    warehouse.reload(upload("b.csv", make_cell_line("C3")))
    assert get_loaded_customer_ids(warehouse) == ["C2", "C3"]


def test_load_fails_on_target_schema_mismatch(spark, warehouse, upload):
    get_streamed_table(spark, warehouse.root).create_if_absent()
    with pytest.raises(FileExistsError, match="other columns"):
        warehouse.load(upload("a.csv", make_cell_line("C1")))
