"""Tests that a batch's bytes read and written don't grow with the size of the rest of the table."""

import json

import pytest
from pyspark.sql import DataFrame

from pendopo.maintenance.registers import GuestRegister, InvitationRegister, Register
from pendopo.schemas import INPUT_SCHEMAS
from pendopo.sources.shelves import BOOKS_PER_BUCKET
from pendopo.streaming import receptions, weather
from tests.support import parse_datetime, make_df

JOBS = [
    receptions.SilverGuests,
    receptions.HourlyArrivals,
    receptions.Attendance,
    receptions.ArrivalWaves,
    weather.DailyWeather,
    GuestRegister,
    InvitationRegister,
]


def make_sheet_rows(spark, buckets: range, first_row: int) -> DataFrame:
    """Generate one 200-row workbook per bucket, with both guest and invitation sheet columns."""
    return spark.range(
        200 * buckets.start, 200 * buckets.stop, numPartitions=1
    ).selectExpr(
        f"id div 200 * {BOOKS_PER_BUCKET} AS book_id",
        f"{first_row} + id % 200 AS row_no",
        "timestamp_ntz '2026-01-10 12:00' AS landed_at",
        "format_string('10/01/2026 %d:%02d:00', id % 12, id % 200 div 50 * 15) AS created_at",
        *[
            f"md5(string(id)) AS {name}"
            for name in ("kode_tamu", "kode_undangan", "nama")
        ],
        *[f"'1' AS {name}" for name in ("alamat", "nominal", "pihak", "jenis_kelamin")],
    )


def make_responses(spark, regency_ids: range, temperature: int) -> DataFrame:
    """Generate a forecast response for one village in each of the given regencies."""
    hourly_forecasts = [
        {"local_datetime": f"2026-01-10 {hour:02}:00:00", "t": temperature}
        for hour in range(24)
    ]
    villages = [
        dict.fromkeys(("provinsi", "kotkab", "kecamatan", "desa"), str(n))
        for n in regency_ids
    ]
    bodies = [
        json.dumps({"lokasi": village, "data": [{"cuaca": [hourly_forecasts]}]})
        for village in villages
    ]
    return make_df(
        spark,
        INPUT_SCHEMAS["forecast_docs"],
        [(1, parse_datetime("2026-01-09"), body) for body in bodies],
    )


def process_test_batch(spark, job, keys: range, batch_id: int) -> None:
    if isinstance(job, weather.DailyWeather):
        job.process(job.prepare(make_responses(spark, keys, batch_id)), batch_id)
        return
    sheet_df = make_sheet_rows(spark, keys, first_row=1 + 50 * batch_id)
    invitations, guests = (
        sheet_df.select(*INPUT_SCHEMAS[name])
        for name in ("invitation_rows", "guest_rows")
    )
    if isinstance(job, Register):
        job.merge(guests if isinstance(job, GuestRegister) else invitations)
    else:
        streams = (
            [invitations, guests]
            if isinstance(job, receptions.Attendance)
            else [guests]
        )
        job.process(job.prepare(*streams), batch_id)


def get_io_bytes(spark) -> tuple[int, int]:
    """Return the cumulative bytes read and written by all tasks on the local filesystem."""
    counters = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
            "file"
        )
    )
    return counters.getLong("bytesRead"), counters.getLong("bytesWritten")


@pytest.mark.parametrize("kind", JOBS, ids=lambda job_class: job_class.__name__)
def test_single_key_batch_io_is_independent_of_table_size(spark, tmp_path, kind):
    io_bytes = []
    for num_other_keys in (2, 20):
        job = kind(spark, f"{tmp_path}/{num_other_keys:02}")
        process_test_batch(spark, job, range(1 + num_other_keys), batch_id=0)
        io_before = get_io_bytes(spark)
        process_test_batch(spark, job, range(1), batch_id=1)
        io_bytes.append(
            [after - before for after, before in zip(get_io_bytes(spark), io_before)]
        )
    assert min(io_bytes[0]) > 0 and io_bytes[1] == pytest.approx(io_bytes[0], rel=0.1)


def test_bucket_count_is_bounded_for_many_regencies(spark, tmp_path):
    job = weather.DailyWeather(spark, str(tmp_path))
    process_test_batch(spark, job, range(80), batch_id=0)
    assert len(list(tmp_path.glob("slots/shelf=*"))) <= 32
    assert job.read().count() == 80


def test_rejects_directory_with_incompatible_bucket_layout(spark, tmp_path):
    (tmp_path / "slots" / "shelf=-123456").mkdir(parents=True)
    with pytest.raises(ValueError, match="new folder"):
        weather.DailyWeather(spark, str(tmp_path))
