"""Streaming results match batch results despite out-of-order rows and replayed micro-batches."""

from functools import partial, partialmethod
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from pendopo.functions.json_text import to_single_line
from pendopo.layers import duckdb_sql as layers_sql
from pendopo.layers.silver import distinct_readings
from pendopo.schemas import GUEST_SHEET, INPUT_SCHEMAS
from pendopo.sources.files import write_lines, write_parquet
from pendopo.sources.tables import WeeklyTable
from pendopo.streaming import duckdb_sql as streaming_sql
from pendopo.streaming import receptions, weather
from pendopo.streaming.running import (
    read_line_stream,
    read_parquet_stream,
    run_available,
)
from tests.support import (
    assert_same_rows,
    executed_plan,
    run_reference_sql,
    get_file_mtimes,
    make_df,
)

HASH_SPLIT_PREDICATE = "hash(*) % 2 = 0"


def delete_last_commit(folder: Path) -> None:
    """Simulate a crash after a micro-batch is processed but before it is committed."""
    for commits_dir in folder.rglob("commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def run_with_restart(
    job, folder: Path, streams, write_batch, first_batch_predicate: str
) -> None:
    """Process two micro-batches with a restart in between, then replay the second."""
    for predicate in (first_batch_predicate, f"NOT ({first_batch_predicate})"):
        write_batch(predicate)
        run_available(job.writers(*streams))
    delete_last_commit(folder)
    run_available(job.writers(*streams))

    mtimes = get_file_mtimes(folder)
    run_available(job.writers(*streams))
    assert get_file_mtimes(folder) == mtimes


@pytest.fixture
def played(spark, inputs, tmp_path):
    def write_batch(tables, predicate):
        for table in tables:
            write_parquet(
                inputs.read(table).filter(predicate), f"{tmp_path}/{table}", "append"
            )

    def run_job(job_class, tables, first_batch_predicate):
        job = job_class(spark, f"{tmp_path}/job")
        streams = [
            read_parquet_stream(spark, f"{tmp_path}/{name}", INPUT_SCHEMAS[name])
            for name in tables
        ]
        run_with_restart(
            job,
            tmp_path / "job",
            streams,
            partial(write_batch, tables),
            first_batch_predicate,
        )
        return job

    return run_job


ORDER_INDEPENDENT_JOBS = {
    weather.BronzeWeather: (["forecast_docs"], layers_sql.DOCUMENT_READINGS),
    weather.SilverWeather: (["forecast_rows"], layers_sql.WEATHER_DIMENSION),
    weather.DailyWeather: (["forecast_docs"], streaming_sql.DAILY_WEATHER_OF_DOCUMENTS),
    receptions.SilverGuests: (["guest_rows"], streaming_sql.LATEST_GUEST_DELIVERIES),
    receptions.Attendance: (
        ["invitation_rows", "guest_rows"],
        streaming_sql.CODE_STATUSES,
    ),
    receptions.ArrivalWaves: (["guest_rows"], streaming_sql.ARRIVAL_WAVES),
}


@pytest.mark.parametrize(
    "kind", ORDER_INDEPENDENT_JOBS, ids=lambda job_class: job_class.__name__
)
def test_result_is_independent_of_arrival_order(played, awkward_dir, kind):
    tables, sql = ORDER_INDEPENDENT_JOBS[kind]
    assert_same_rows(
        played(kind, tables, HASH_SPLIT_PREDICATE).read(),
        run_reference_sql(sql, awkward_dir),
    )


def test_stream_compacts_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("pendopo.streaming.job.COMPACT_EVERY", 2)
    monkeypatch.setattr(
        WeeklyTable, "compact", partialmethod(WeeklyTable.compact, many_files=2)
    )
    job = weather.SilverWeather(spark, f"{tmp_path}/job")
    columns = INPUT_SCHEMAS["forecast_rows"]
    for temperature in ("20", "21"):
        reading = {"local_datetime": "2026-01-10 10:00:00", "t": temperature}
        write_parquet(
            make_df(spark, columns, [reading]), f"{tmp_path}/bronze", "append"
        )
        run_available(
            job.writers(read_parquet_stream(spark, f"{tmp_path}/bronze", columns))
        )

    assert_same_rows(job.read().select("temperature"), [(20,), (21,)])
    assert len(get_file_mtimes(tmp_path / "job" / "readings")) == 1


def test_each_rain_alert_is_logged_once(played, awkward_dir):
    job = played(
        weather.RainAlerts, ["forecast_rows"], "date(ingested_at) < '2026-01-24'"
    )
    assert_same_rows(
        job.read(), run_reference_sql(streaming_sql.RAIN_ALERTS, awkward_dir)
    )


def test_each_arrival_is_counted_once_and_late_rows_are_stored_separately(
    played, awkward_dir
):
    job = played(
        receptions.HourlyArrivals, ["guest_rows"], "date(landed_at) < '2026-01-31'"
    )
    hourly_counts = job.read().collect()
    assert_same_rows(
        hourly_counts,
        run_reference_sql(streaming_sql.ARRIVALS_BY_PUNCTUALITY, awkward_dir),
    )
    assert (
        job.read_late_arrivals().count() == sum(row.late for row in hourly_counts) > 0
    )


def test_each_raw_line_reaches_bronze_and_the_finance_fact_once(
    spark, inputs, tmp_path
):
    def write_batch(predicate):
        lines_df = inputs.landed_lines.filter(predicate).filter(
            col("sheet") == GUEST_SHEET
        )
        write_lines(
            lines_df.select(to_single_line("line")), f"{tmp_path}/raw", "append"
        )

    job = receptions.GiftFinance(spark, f"{tmp_path}/job")
    run_with_restart(
        job,
        tmp_path / "job",
        [read_line_stream(spark, f"{tmp_path}/raw")],
        write_batch,
        HASH_SPLIT_PREDICATE,
    )

    bronze_df = spark.read.parquet(f"{tmp_path}/job/bronze")
    assert_same_rows(
        bronze_df, run_reference_sql(layers_sql.BRONZE_GUESTS, inputs.folder)
    )
    assert_same_rows(
        job.read(),
        run_reference_sql(streaming_sql.GIFT_FINANCE_OF_LINES, inputs.folder),
    )


def test_batch_readings_are_deduplicated_in_one_shuffle(inputs):
    assert executed_plan(distinct_readings(inputs.forecast_rows)).count("Exchange") == 1
