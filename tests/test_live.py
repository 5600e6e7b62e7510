"""Tests that dashboards read a consistent gold snapshot regardless of the publisher's state."""

import time
from dataclasses import replace
from datetime import timedelta

import pytest

from pendopo.defaults import RUN_TIME
from pendopo.layers.duckdb_sql import GIFT_FINANCE, GUEST_DIMENSION
from pendopo.plans.derived import Run
from pendopo.plans.jobs import GOLD, JOBS
from pendopo.plans.live import GoldPublisher, GoldVersion, latest_version
from pendopo.plans.queries import live_refresh_consistent_reads
from pendopo.schemas import INPUT_SCHEMAS
from pendopo.sources.files import write_parquet
from pendopo.sources.inputs import BRONZE_TABLES, Inputs
from pendopo.sources.lake import Lake
from pendopo.streaming.running import run_available, start_queries
from tests.support import (
    Interrupted,
    run_reference_sql,
    get_file_mtimes,
    make_df,
    interrupt,
    write_tables,
)

CELLS = "T", "U", "10/01/2026 9:00:00"


def guest_counts_across_tables(version: GoldVersion) -> set[int]:
    counts_sql = """
        SELECT (SELECT count(*) FROM tamu),
               (SELECT sum(total_semua_amplop) FROM fact_keuangan),
               (SELECT sum(total_tamu_hadir) FROM fact_kehadiran),
               (SELECT sum(tamu_datang) FROM fact_grafik_kehadiran_perjam)"""
    return set(version.open_session().sql(counts_sql).first())


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "gold")


@pytest.fixture
def run(spark, tmp_path) -> Run:
    return Run(
        Lake(spark, str(tmp_path / "lake")), Inputs(spark, str(tmp_path / "inputs"))
    )


@pytest.fixture
def sign_in(tmp_path):
    """Return a function that appends a guest to the live sheet."""
    sheet_rows = []

    def add_guest(arrival_time: str = CELLS[2]) -> None:
        sheet_rows.append((1, len(sheet_rows) + 1, *CELLS[:2], arrival_time))
        write_tables(tmp_path / "inputs", guest_sheet=sheet_rows)

    return add_guest


def test_versions_publish_atomically_and_stay_readable_while_retained(
    spark, tmp_path, root, run, sign_in, monkeypatch
):
    publisher = GoldPublisher(spark, root, lambda: run, keep=1)
    sign_in()
    assert latest_version(spark, root) is None
    (query,) = start_queries(publisher.writers(), timedelta(hours=1))
    while query.isActive and not query.lastProgress:
        time.sleep(0.1)
    query.stop()
    first = latest_version(spark, root)
    assert first.builds == dict.fromkeys(GOLD, [1])

    sign_in()
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        failing_job = replace(JOBS["gold_gift_finance"], action=interrupt)
        patch.setitem(JOBS, "gold_gift_finance", failing_job)
        publisher.publish()
    assert latest_version(spark, root) == first

    second = publisher.publish()
    assert (guest_counts_across_tables(first), guest_counts_across_tables(second)) == (
        {1},
        {2},
    )
    assert (second.builds["gold_attendance"], second.builds["gold_daily_weather"]) == (
        [2],
        [1],
    )

    for _ in range(2):
        sign_in()
        assert publisher.publish() == latest_version(spark, root)
    assert sorted(int(build.name) for build in tmp_path.glob("gold/builds/*")) == [
        1,
        3,
        4,
    ]


def test_incremental_publish_writes_only_new_rows_and_is_noop_without_changes(
    spark, tmp_path, root, run, sign_in
):
    publisher = GoldPublisher(
        spark, root, lambda: replace(run, incremental=True), keep=0
    )
    for guest_count, day in enumerate((10, 11, 10), start=1):
        sign_in(f"{day}/01/2026 9:00:00")
        assert guest_counts_across_tables(publisher.publish()) == {guest_count}
    assert Lake(spark, f"{root}/builds/{3:09}").read("gold_dim_guests").count() == 1

    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        publisher.publish().number == 3 and get_file_mtimes(tmp_path) == mtimes_before
    )


def test_row_arriving_between_trigger_and_build_is_deferred_to_next_version(
    spark, tmp_path, root
):
    source_dirs = {table: str(tmp_path / table) for table in BRONZE_TABLES.values()}
    tables_with_late_rows = []

    def append_row(table: str) -> None:
        df = make_df(spark, INPUT_SCHEMAS[table], [(1, 1, RUN_TIME, *CELLS)])
        write_parquet(df, source_dirs[table], mode="append")

    def create_run_context() -> Run:
        if tables_with_late_rows:
            append_row(tables_with_late_rows.pop())
        return Run(Lake(spark, root), incremental=True)

    def trigger_publish() -> tuple[int, set[int]]:
        run_available(
            GoldPublisher(spark, root, create_run_context).following(source_dirs)
        )
        version = latest_version(spark, root)
        return version.number, guest_counts_across_tables(version)

    append_row("guest_rows")
    assert trigger_publish() == (1, {1})
    append_row("invitation_rows")
    tables_with_late_rows.append("guest_rows")
    assert trigger_publish() == (2, {1})
    assert trigger_publish() == (3, {2})


def test_final_version_contains_all_replayed_history(spark, awkward_dir):
    rows_by_dataset = {
        row.dataset: row
        for row in live_refresh_consistent_reads(spark, awkward_dir).collect()
    }
    assert set(rows_by_dataset) == set(GOLD) and {
        row.version for row in rows_by_dataset.values()
    } == {2}
    assert rows_by_dataset["gold_dim_weather"].built_in_version == 1
    for dataset, sql in [
        ("gold_dim_guests", GUEST_DIMENSION),
        ("gold_gift_finance", GIFT_FINANCE),
    ]:
        assert rows_by_dataset[dataset].row_count == len(
            run_reference_sql(sql, awkward_dir)
        )
