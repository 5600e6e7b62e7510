"""Tests for layer transformations, using hand-written rows and hand-computed expected values."""

from datetime import date

import pytest

from pendopo.defaults import RUN_TIME
from pendopo.layers import current, gold, silver
from pendopo.schemas import DATASET_SCHEMAS
from tests.support import assert_same_rows, parse_datetime, make_df

RUN_DATE, DAY = RUN_TIME.date(), date(2026, 1, 10)
ARRIVAL = {"kode_tamu": "T", "created_at": "10/01/2026 9:30:00"}
READING = {
    "ingested_at": parse_datetime("2026-01-09"),
    "provinsi": "Jawa",
    "kotkab": "Kota",
    "kecamatan": "Satu",
    "desa": "Tapanrejo",
    "local_datetime": "2026-01-10 10:00:00",
    "weather_desc": "Cerah",
    "t": "20",
}


@pytest.fixture
def guests(spark):
    def build(*rows):
        bronze_df = make_df(
            spark, DATASET_SCHEMAS["bronze_guests"], [ARRIVAL | row for row in rows]
        )
        return silver.guests(bronze_df, RUN_TIME)

    return build


@pytest.fixture
def invitations(spark):
    def build(*codes):
        bronze_df = make_df(spark, DATASET_SCHEMAS["bronze_invitations"], zip(codes))
        return silver.invitations(bronze_df, RUN_TIME)

    return build


@pytest.fixture
def readings(spark):
    return lambda *rows: make_df(
        spark, DATASET_SCHEMAS["bronze_weather"], [READING | row for row in rows]
    )


def guests_with_codes(*codes) -> list[dict]:
    return [{"kode_undangan": code} for code in codes]


def test_attendance_counts_joined_pairs_and_assigns_absentees_to_run_date(
    invitations, guests
):
    walk_in_invalid_time = {"kode_undangan": "Y", "created_at": "soon"}
    fact_df = gold.attendance(
        invitations("A", "B", None),
        guests(*guests_with_codes("A", " A", None, "Z"), walk_in_invalid_time),
    )
    assert_same_rows(
        fact_df, [(DAY, 2, 4, 1, 2), (RUN_DATE, 1, 0, 2, 1), (None, 0, 1, 0, 1)]
    )


def test_attendance_joins_on_empty_codes_unless_disabled(invitations, guests):
    input_dfs = invitations("", " "), guests(*guests_with_codes("", "", ""))
    assert_same_rows(gold.attendance(*input_dfs), [(DAY, 6, 6, 0, 0)])
    assert_same_rows(
        gold.attendance(*input_dfs, match_empty_codes=False),
        [(DAY, 0, 3, 3, 3), (RUN_DATE, 0, 0, 2, 2)],
    )


def test_family_side_total_is_null_only_if_all_rows_match_side_with_null_amount(guests):
    next_day = {"created_at": "11/01/2026 9:30:00", "nominal": "2000000000"}
    guests_df = guests(
        {"pihak": "Laki-laki", "nominal": "kado"},
        next_day | {"pihak": "Perempuan"},
        next_day | {"pihak": "perempuan", "kode_tamu": None},
        {"created_at": "", "nominal": "5"},
    )
    assert_same_rows(
        gold.gift_finance(guests_df),
        [
            (DAY, 1, None, 0, 0, 1, None, None),
            (date(2026, 1, 11), 0, 0, 1, 2_000_000_000, 1, 4_000_000_000, 2e9),
        ],
    )


def test_hour_with_only_null_guest_codes_counts_zero(guests):
    null_code_row = {"kode_tamu": None, "created_at": "10/01/2026 0:00:00"}
    guests_df = guests({}, {"kode_tamu": ""}, null_code_row, {"created_at": None})
    assert_same_rows(gold.hourly_arrivals(guests_df), [(DAY, 9, 2), (DAY, 0, 0)])


def test_silver_keeps_revisions_under_one_key_and_current_keeps_latest(readings):
    revision = {
        "ingested_at": parse_datetime("2026-01-10"),
        "t": "18",
        "desa": " TAPANREJO",
    }
    bronze_df = readings({}, {"t": "20.4"}, revision)

    weather_rows = silver.weather(bronze_df, RUN_TIME).collect()
    assert sorted(row.temperature for row in weather_rows) == [18, 20]
    assert len({row.cuaca_id for row in weather_rows}) == 1
    assert [
        row.temperature for row in current.current_forecasts(bronze_df).collect()
    ] == [18]


def test_daily_weather_returns_one_row_per_regency_spelling(readings):
    bronze_df = readings(
        {}, {"kotkab": "KOTA", "t": "21"}, {"desa": "Lain", "t": "23", "hu": "80"}
    )
    input_dfs = silver.weather(bronze_df, RUN_TIME), silver.locations(
        bronze_df, RUN_TIME
    )

    fact_df = gold.daily_weather(*input_dfs, "tapanrejo")
    assert_same_rows(
        fact_df.drop("lokasi_id"), [(DAY, 20, 23, 21.33, 80.0, "Cerah")] * 2
    )
    assert gold.daily_weather(*input_dfs, "nowhere").isEmpty()
