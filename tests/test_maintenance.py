"""Maintained tables converge regardless of load batching, ordering, replays or interruptions."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from pendopo.layers import duckdb_sql as layers_sql
from pendopo.layers.bronze import extract_response_readings
from pendopo.layers.silver import distinct_readings
from pendopo.maintenance import backfill, compaction, queries
from pendopo.maintenance import duckdb_sql as maintenance_sql
from pendopo.maintenance.forecasts import ForecastTable
from pendopo.maintenance.mirrors import SheetMirror
from pendopo.maintenance.registers import GuestRegister, InvitationRegister
from pendopo.maintenance.villages import VillageDimension
from pendopo.operators import skew
from pendopo.plans.migration import import_weather_history
from pendopo.schemas import GUEST_SHEET
from pendopo.sources.files import write_parquet
from pendopo.sources.filesystem import Location
from pendopo.sources.lake import Lake
from pendopo.sources.tables import WeeklyTable
from tests.support import (
    Interrupted,
    assert_same_rows,
    executed_plan,
    run_reference_sql,
    get_file_mtimes,
    interrupt,
)


def merge_after_crash(monkeypatch, table, df):
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(WeeklyTable, "replace_weeks", interrupt)
        table.merge(df)
    table.merge(df)


@pytest.mark.parametrize(
    "kind, sql",
    [
        (
            ForecastTable,
            layers_sql.current_forecasts(layers_sql.HISTORY_AND_DOCUMENT_READINGS),
        ),
        (VillageDimension, maintenance_sql.VILLAGE_DIMENSION),
    ],
    ids=["forecasts", "villages"],
)
def test_history_can_be_merged_after_newer_documents(
    inputs, tmp_path, monkeypatch, kind, sql
):
    table = kind(inputs.spark, str(tmp_path / "table"))
    table.rebuild(extract_response_readings(inputs.forecast_docs))
    merge_after_crash(monkeypatch, table, inputs.forecast_rows)
    assert_same_rows(table.read(), run_reference_sql(sql, inputs.folder))


def test_forecast_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first_rows = queries.forecast_upsert(spark, awkward_dir, str(tmp_path)).collect()
    second_df = queries.forecast_upsert(spark, awkward_dir, str(tmp_path))
    assert {row.outcome for row in first_rows} == {"inserted", "updated", "kept"}
    assert_same_rows(second_df, [(*row[:-1], "kept") for row in first_rows])


@pytest.mark.parametrize(
    "kind, table, code, sql",
    [
        (GuestRegister, "guest_rows", "kode_tamu", maintenance_sql.GUEST_REGISTER),
        (
            InvitationRegister,
            "invitation_rows",
            "kode_undangan",
            maintenance_sql.INVITATION_REGISTER,
        ),
    ],
    ids=["guests", "invitations"],
)
def test_register_merges_overlapping_loads(
    inputs, tmp_path, monkeypatch, kind, table, code, sql
):
    register = kind(inputs.spark, str(tmp_path))
    df = inputs.read(table)
    bucket = pmod(F.hash("row_no", "landed_at"), lit(3))

    register.merge(df.filter(bucket > 0))
    merge_after_crash(monkeypatch, register, df.filter(bucket < 2))

    missing_code_sql = f"FROM {table} WHERE ifnull(trim({code}, ' '), '') = ''"
    assert_same_rows(register.read(), run_reference_sql(sql, inputs.folder))
    assert_same_rows(
        register.set_aside.read(), run_reference_sql(missing_code_sql, inputs.folder)
    )


def test_mirror_sync_matches_sheet_and_preserves_closed_workbooks(
    spark, inputs, tmp_path
):
    mirror = SheetMirror(spark, str(tmp_path), GUEST_SHEET)
    live_df = inputs.live_sheet(GUEST_SHEET)
    mirror.rebuild(inputs.guest_rows)
    closed_rows = mirror.read().join(live_df, "book_id", "left_anti").collect()

    changes = mirror.sync(live_df).collect()

    assert {row.change_type for row in changes} == {"insert", "update", "delete"}
    assert mirror.sync(live_df).isEmpty()
    assert_same_rows(mirror.read().join(live_df, "book_id", "left_anti"), closed_rows)


def test_backfill_rewrites_only_partitions_with_late_rows(spark, inputs, tmp_path):
    backfill.write_daily_close(inputs.guest_rows, str(tmp_path))
    before = get_file_mtimes(tmp_path)
    for _ in range(2):
        backfill.backfill_late_rows(inputs.guest_rows, str(tmp_path))

    facts = backfill.read_finance(spark, str(tmp_path)).collect()
    unchanged = {
        path.parent.name
        for path, _ in before.items() & get_file_mtimes(tmp_path).items()
    }
    assert unchanged and unchanged == {
        f"date_key={row.date_key}" for row in facts if not row.late_rows
    }
    assert_same_rows(
        facts, run_reference_sql(maintenance_sql.BACKFILLED_FINANCE, inputs.folder)
    )


class TestCompaction:
    @pytest.fixture
    def lake(self, spark, inputs, tmp_path) -> Lake:
        lake = Lake(spark, str(tmp_path))
        import_weather_history(lake, inputs)
        return lake

    def test_row_loss_aborts_without_replacing_files(self, lake, monkeypatch):
        def write_truncated(df, path):
            write_parquet(df.limit(5), path)

        before = get_file_mtimes(lake.path("bronze_weather"))
        monkeypatch.setattr(compaction, "write_parquet", write_truncated)
        with pytest.raises(compaction.CompactionError):
            compaction.compact_bronze_weather(lake)
        assert get_file_mtimes(lake.path("bronze_weather")) == before

    def test_next_writer_completes_an_interrupted_swap(
        self, lake, awkward_dir, monkeypatch
    ):
        original_move = Location.move_to

        def move_and_crash(source, target):
            original_move(source, target)
            raise Interrupted

        with monkeypatch.context() as patch, pytest.raises(Interrupted):
            patch.setattr(Location, "move_to", move_and_crash)
            compaction.compact_bronze_weather(lake)
        assert not Path(lake.path("bronze_weather")).exists()

        expected = run_reference_sql(
            maintenance_sql.COMPACTED_BRONZE_WEATHER, awkward_dir
        )
        with lake.sole_writer():
            assert_same_rows(compaction.read_compacted(lake), expected)
        compaction.compact_bronze_weather(lake)
        assert_same_rows(compaction.read_compacted(lake), expected)
        silver_df = distinct_readings(lake.read("bronze_weather"))
        assert_same_rows(
            silver_df, run_reference_sql(layers_sql.WEATHER_DIMENSION, awkward_dir)
        )

    def test_repartitions_by_row_count_before_aggregating(self, lake, monkeypatch):
        plans = []
        row_count = lake.read("bronze_weather").count()

        def capture_plan_and_write(compacted_df, path):
            plans.append(executed_plan(compacted_df))
            write_parquet(compacted_df, path)

        monkeypatch.setattr(compaction, "write_parquet", capture_plan_and_write)
        monkeypatch.setattr(compaction, "ROWS_PER_TASK", row_count // 3 + 1)
        compaction.compact_bronze_weather(lake)
        _, before_shuffle = plans[0].split("Exchange")
        assert (
            ", 3), REPARTITION_BY_NUM" in before_shuffle
            and "Aggregate" not in before_shuffle
        )

    def test_splitting_skewed_days_gives_same_result(
        self, lake, awkward_dir, monkeypatch
    ):
        monkeypatch.setattr(
            compaction, "split_crowded", partial(skew.split_crowded, min_rows=3)
        )
        compaction.compact_bronze_weather(lake)
        expected = run_reference_sql(
            maintenance_sql.COMPACTED_BRONZE_WEATHER, awkward_dir
        )
        assert_same_rows(compaction.read_compacted(lake), expected)
