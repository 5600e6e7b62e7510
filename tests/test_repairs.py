"""Cursor recovery and PII expiry are idempotent and crash-safe. Guest names are fictitious."""

from datetime import date

import pytest

from pendopo.layers import landing
from pendopo.maintenance.queries import guest_data_expiry, sheet_cursor_recovery
from pendopo.plans import chains
from pendopo.schemas import GUEST_SHEET, INPUT_SCHEMAS
from pendopo.sources import lake as lake_module
from pendopo.sources.files import read_json, write_lines
from pendopo.sources.inputs import Inputs
from pendopo.sources.lake import Lake
from pendopo.sources.loads import HISTORY_LOAD
from pendopo.sources.progress import CheckpointedTable
from tests.support import (
    Interrupted,
    assert_same_rows,
    parse_datetime,
    get_file_mtimes,
    make_df,
    interrupt,
    compressed_size_ratio,
    read_decompressed,
    write_tables,
)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


def test_recovery_lands_missing_rows_once_and_corrects_cursors(
    spark, lake, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "inputs",
        guest_rows=[
            (book_id, row_no, parse_datetime("2026-01-01"))
            for book_id, row_no in [(1, 1), (1, 1), (1, 5), (2, 2)]
        ],
        guest_sheet=[(1, 1, "edited"), (1, 2), (1, 6), (3, 1)],
        sheet_cursors=[
            (1, "Tamu", 4),
            (2, "Tamu", 9),
            (2, "Undangan", 3),
            (2, "tamu", 7),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        original_save = CheckpointedTable.save
        patch.setattr(
            CheckpointedTable,
            "save",
            lambda *args: interrupt() if args[-1] else original_save(*args),
        )
        sheet_cursor_recovery(spark, data_dir, lake.root)

    report_df = sheet_cursor_recovery(spark, data_dir, lake.root).filter(
        "sheet <> 'Undangan'"
    )
    assert_same_rows(
        report_df,
        [
            (1, "Tamu", 4, 6, 1, 1, 2),
            (2, "Tamu", 9, 2, 0, 0, 1),
            (3, "Tamu", 0, 1, 0, 1, 0),
            (2, "tamu", 7, 0, 0, 0, 0),
        ],
    )

    mtimes = get_file_mtimes(lake.root)
    rerun_df = sheet_cursor_recovery(spark, data_dir, lake.root)
    assert rerun_df.filter("recovered_rows + new_rows > 0").isEmpty()
    assert get_file_mtimes(lake.root) == mtimes

    landing.land_sheet(
        lake,
        GUEST_SHEET,
        make_df(spark, INPUT_SCHEMAS["guest_sheet"], [(1, 6), (2, 3)]),
    )
    raw_df = read_json(
        spark, lake.path("raw_guests"), {"book_id": "int", "row_no": "int"}
    )
    assert_same_rows(
        raw_df, [(1, 1), (1, 1), (1, 2), (1, 5), (1, 6), (2, 2), (2, 3), (3, 1)]
    )


def test_expiry_erases_pii_from_all_files_and_preserves_facts(
    spark, lake, tmp_path, monkeypatch
):
    def make_guest(book_id: int, landed_at: str, name: str) -> dict:
        fields = {
            "kode_tamu": "T",
            "created_at": "10/12/2025 9:00:00",
            "nominal": "5",
            "alamat": "",
        }
        return {
            "book_id": book_id,
            "row_no": 1,
            "landed_at": parse_datetime(landed_at),
            "nama": name,
            **fields,
        }

    data_dir = write_tables(
        tmp_path / "inputs",
        receptions=[(1, date(2025, 12, 31)), (2, date(2026, 1, 1)), (3, None)],
        guest_rows=[
            *[make_guest(1, "2026-02-01", "Gone")] * 2,
            make_guest(2, "2025-01-01", "Kept"),
            make_guest(3, "2025-12-31 23:59:59.999999", "Gone"),
            make_guest(4, "2026-01-01", "Kept"),
        ],
        guest_sheet=[{"book_id": 1, "row_no": 2, "nama": "Gone"}],
    )
    facts = chains.refresh_receptions(Inputs(spark, data_dir), lake.root).collect()

    def crash_on_raw_write(lines_df, path):
        is_raw = path.startswith(lake.path("raw_guests"))
        write_lines(lines_df.limit(1) if is_raw else lines_df, path)
        if is_raw:
            raise Interrupted

    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(lake_module, "write_lines", crash_on_raw_write)
        guest_data_expiry(spark, data_dir, lake.root)

    layers = ["raw", "bronze", "silver", "gold"]
    pii_counts = [(None, None, 4), ("Kept", "", 2)]
    expected = [(layer, "Tamu", *row) for layer in layers for row in pii_counts]
    assert_same_rows(guest_data_expiry(spark, data_dir, lake.root), expected)
    mtimes = get_file_mtimes(lake.root)
    assert not any(
        b"Gone" in path.read_bytes() + read_decompressed(path) for path in mtimes
    )

    assert_same_rows(guest_data_expiry(spark, data_dir, lake.root), expected)
    assert get_file_mtimes(lake.root) == mtimes
    assert_same_rows(
        chains.refresh_receptions(Inputs(spark, data_dir), lake.root), facts
    )


def test_rewritten_history_and_its_staged_copy_are_compressed(spark, lake, monkeypatch):
    lines_df = spark.range(2000, numPartitions=1).selectExpr(
        "to_json(struct(id AS kode_undangan))"
    )
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(Lake, "_complete_rewrite", interrupt)
        lake.rewrite_load("raw_guests", HISTORY_LOAD, lines_df)
    assert compressed_size_ratio(lake.root) < 0.3

    with lake.sole_writer():
        assert_same_rows(lake.read("raw_guests"), lines_df)
    assert compressed_size_ratio(lake.root) < 0.3
