"""Tests for tables, loads, leases and scratch space, focusing on interrupted writes."""

import os
import shutil
import time
from contextlib import nullcontext
from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pendopo.sources.files import write_parquet
from pendopo.sources.filesystem import Location
from pendopo.sources.lease import LeaseHeldError, LeaseLostError, lease
from pendopo.sources.loads import LoadFolder
from pendopo.sources.progress import CheckpointedTable
from pendopo.sources.scratch import (
    keeping_only_its_result,
    materialize,
    get_shared_folder,
    temporary_steps,
)
from pendopo.sources.tables import WeeklyTable
from tests.support import (
    Interrupted,
    assert_same_rows,
    get_file_mtimes,
    make_df,
    interrupt,
    settings,
)

COLUMNS = {"day": "date", "total": "bigint"}
JANUARY = date(2026, 1, 5)
FEBRUARY = date(2026, 2, 2)


def add_up(stored, changes):
    return stored.unionByName(changes).groupBy("day").agg(F.sum("total").alias("total"))


@pytest.fixture
def table(spark, tmp_path) -> WeeklyTable:
    table = WeeklyTable(
        spark, str(tmp_path / "table"), COLUMNS, key=["day"], time="day"
    )
    table.replace(make_df(spark, COLUMNS, [(JANUARY, 1), (FEBRUARY, 2), (None, 3)]))
    return table


def test_merge_rewrites_only_affected_partitions(spark, table):
    january_mtimes = get_file_mtimes(f"{table.path}/week={JANUARY}")
    table.merge(make_df(spark, COLUMNS, [(FEBRUARY, 10), (None, 10)]), add_up)

    assert_same_rows(table.read(), [(JANUARY, 1), (FEBRUARY, 12), (None, 13)])
    assert (
        january_mtimes
        and get_file_mtimes(f"{table.path}/week={JANUARY}") == january_mtimes
    )


def test_merge_applies_exactly_once_after_crash_during_partition_overwrite(
    spark, table, monkeypatch
):
    def delete_partition_and_crash(*_):
        shutil.rmtree(f"{table.path}/week={FEBRUARY}")
        raise Interrupted

    changes = make_df(spark, COLUMNS, [(FEBRUARY, 10)])
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(WeeklyTable, "replace_weeks", delete_partition_and_crash)
        table.merge(changes, add_up, batch_id=4)
    table.merge(changes, add_up, batch_id=4)

    assert_same_rows(table.read(), [(JANUARY, 1), (FEBRUARY, 12), (None, 3)])


def test_upsert_moves_rows_across_partitions_and_clears_emptied_partitions(
    spark, tmp_path
):
    columns = {"id": "int", "day": "date"}
    march = date(2026, 3, 2)
    table = WeeklyTable(spark, str(tmp_path / "table"), columns, key=["id"], time="day")
    table.replace(make_df(spark, columns, [(1, JANUARY), (2, FEBRUARY), (None, None)]))
    january_mtimes = get_file_mtimes(f"{table.path}/week={JANUARY}")

    changes = make_df(spark, columns, [(2, march), (None, march), (3, march)])
    table.upsert(changes, lambda df: df.groupBy("id").agg(F.max("day").alias("day")))

    parquet_df = spark.read.parquet(table.path).select(*columns)
    assert_same_rows(parquet_df, [(1, JANUARY), (2, march), (3, march), (None, march)])
    assert get_file_mtimes(f"{table.path}/week={JANUARY}") == january_mtimes


def test_append_ignores_task_output_from_a_killed_write(spark, table):
    orphaned_task_path = (
        f"{table.path}/_temporary/0/task_202601010000_0001_m_000000/week=2026-03-02"
    )
    shutil.copytree(f"{table.path}/week={JANUARY}", orphaned_task_path)

    table.append_unseen(make_df(spark, COLUMNS, [(None, 8), (date(2026, 1, 6), 9)]))

    assert_same_rows(
        table.read(), [(JANUARY, 1), (FEBRUARY, 2), (None, 3), (date(2026, 1, 6), 9)]
    )


def test_compaction_rewrites_only_fragmented_partitions(spark, table):
    for total in (4, 5):
        table.append(make_df(spark, COLUMNS, [(FEBRUARY, total)]))
    rows = table.read().collect()
    january_mtimes = get_file_mtimes(f"{table.path}/week={JANUARY}")

    table.compact(many_files=3)

    assert_same_rows(table.read(), rows)
    assert len(get_file_mtimes(f"{table.path}/week={FEBRUARY}")) == 1
    assert get_file_mtimes(f"{table.path}/week={JANUARY}") == january_mtimes


def test_uncommitted_load_is_ignored_and_its_number_is_reused(spark, tmp_path):
    loads = LoadFolder(spark, str(tmp_path / "loads"))
    for load_number in (1, 2):
        write_parquet(
            make_df(spark, COLUMNS, [(JANUARY, load_number)]),
            loads.load_path(load_number),
        )
    Path(loads.load_path(2), "_SUCCESS").unlink()

    assert loads.next_load() == 2
    assert_same_rows(loads.read(COLUMNS), [(JANUARY, 1)])
    assert_same_rows(loads.read_since(2, COLUMNS), [])


def test_lease_is_renewed_while_held_and_released_on_failure(spark, tmp_path):
    timeout = timedelta(seconds=2)
    with pytest.raises(Interrupted), lease(spark, str(tmp_path), timeout):
        time.sleep(1.25 * timeout.total_seconds())
        with pytest.raises(LeaseHeldError), lease(spark, str(tmp_path), timeout):
            pass
        raise Interrupted
    with lease(spark, str(tmp_path)):
        pass


@pytest.mark.parametrize("failures", [2, 100])
def test_failed_renewals_are_retried_until_the_lease_is_lost(
    spark, tmp_path, monkeypatch, failures
):
    attempts, original_touch = count(), Location.touch

    def flaky_touch(location: Location) -> None:
        if next(attempts) < failures:
            raise OSError("the file system is away")
        original_touch(location)

    monkeypatch.setattr(Location, "touch", flaky_touch)
    expectation = pytest.raises(LeaseLostError) if failures == 100 else nullcontext()
    with expectation, lease(spark, str(tmp_path), timedelta(seconds=2)):
        time.sleep(2.5)


def test_interrupted_save_preserves_previous_checkpoint(spark, tmp_path, monkeypatch):
    checkpointed_table = CheckpointedTable(spark, str(tmp_path))
    for load_number in (1, 2):
        checkpointed_table.save(
            make_df(spark, COLUMNS, [(JANUARY, load_number)]), load_number
        )
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(Location, "write_text", interrupt)
        checkpointed_table.save(make_df(spark, COLUMNS, [(JANUARY, 3)]), 3)
    assert checkpointed_table.next_load() == 3
    assert_same_rows(checkpointed_table.read(COLUMNS), [(JANUARY, 2)])


def test_stale_lease_expires_and_is_not_deleted(spark, tmp_path):
    stale_lease = tmp_path / "1"
    stale_lease.touch()
    os.utime(stale_lease, (0, 0))
    with lease(spark, str(tmp_path)):
        assert (tmp_path / "2").exists()
    assert Location(spark, str(tmp_path)).names() == ["1"]


def test_write_text_replaces_contents_and_move_never_overwrites(spark, tmp_path):
    folder = Location(spark, str(tmp_path))
    assert (folder / "a").read_text() is None
    for name, text in [("a", "a longer first text"), ("a", "é"), ("b", "other")]:
        (folder / name).write_text(text)
    with pytest.raises(OSError):
        (folder / "b").move_to(folder / "a")
    assert (folder / "a").read_text() == "é" and folder.names() == ["a", "b"]


def test_listing_preserves_special_characters_in_names(spark, tmp_path):
    folder = tmp_path / "a, b"
    names = [",", "week=2026-01-05", "x,y", "{é %20}"]
    for name in names:
        (folder / name).mkdir(parents=True)
    assert Location(spark, str(folder)).names() == names
    assert (
        Location(spark, f"{folder}/x,y").names()
        == Location(spark, f"{folder}/z").names()
        == []
    )


def test_materialize_uses_configured_checkpoint_dir(spark, tmp_path):
    checkpoint_conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    with settings(spark, checkpoint_conf):
        df = materialize(spark.range(3))
    assert df.count() == 3 and all(str(tmp_path) in path for path in df.inputFiles())


def test_temporary_steps_removes_only_files_created_in_its_scope(spark):
    retained_file = materialize(spark.range(1)).inputFiles()[0]
    with temporary_steps():
        temp_file = materialize(spark.range(1)).inputFiles()[0]
    assert (
        Location(spark, retained_file).exists()
        and not Location(spark, temp_file).exists()
    )


def test_multi_step_operator_cleans_up_intermediate_files(spark):
    intermediate_files = []

    @keeping_only_its_result
    def duplicate_rows(df):
        intermediate_df = materialize(df)
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.union(intermediate_df)

    assert (
        duplicate_rows(spark.range(1)).count() == 2
        and not Location(spark, intermediate_files[0]).exists()
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda _key, default: default)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)
