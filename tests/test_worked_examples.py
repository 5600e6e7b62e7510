"""Check every audit and report against hand-computed results for two small synthetic receptions."""

import hashlib
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from pendopo.analytics import queries as analytics
from pendopo.concurrency import submit
from pendopo.quality import queries as quality
from tests.support import assert_same_rows, parse_datetime, write_tables

SATURDAY = date(2026, 1, 10)
MONDAY = date(2026, 1, 12)
LANDED = parse_datetime("2026-01-13")
REPLAYED = parse_datetime("2026-02-02")
MISTYPED = parse_datetime("2052-01-12 09:00")
TAPANREJO = ("p", "k", "c", "tapanrejo")
SUKOREJO = ("p", "k", "c", "sukorejo")
BRIDE, GROOM = "Perempuan", "Laki-laki"


def on_saturday(*time_parts: int) -> datetime:
    return datetime(2026, 1, 10, *time_parts)


def make_reading(
    ingest_day: int,
    hour: int,
    temperature: str,
    condition: str,
    rainfall: str,
    **location_overrides: str,
) -> dict:
    return {
        "ingested_at": datetime(2026, 1, ingest_day, 3),
        **{"provinsi": "P", "kotkab": "K", "kecamatan": "C", "desa": "Tapanrejo"},
        **{"lon": "114", "lat": "-8", "timezone": "Asia/Jakarta", **location_overrides},
        "datetime": f"2026-01-10T{hour - 7:02}:00:00Z",
        "local_datetime": str(on_saturday(hour)),
        **{
            "t": temperature,
            "weather_desc": condition,
            "hu": "80",
            "ws": "1",
            "tp": rainfall,
        },
    }


def location_id(names: str) -> str:
    return hashlib.md5(names.encode()).hexdigest().encode().hex().upper()


TABLES = {
    "receptions": [
        (1, SATURDAY, "P", "K", "C", " Tapanrejo"),
        (2, MONDAY, "P", "K", "C", "Sukorjo"),
    ],
    "invitation_rows": [
        (1, 1, LANDED, "A", "Ani", "Wetan"),
        (1, 2, LANDED, "B", "Budi", "Kulon"),
        (1, 3, LANDED, "C", "Citra", "Wetan"),
        (2, 1, LANDED, "D", "Ani", "Wetan"),
    ],
    "guest_rows": [
        (1, 1, LANDED, "T1", "A", "10/01/2026 10:00:00", "Ani", "Wetan", "100", BRIDE),
        (
            1,
            1,
            REPLAYED,
            "T1",
            "A",
            "10/01/2026 10:00:00",
            "Ani",
            "Wetan",
            "100",
            BRIDE,
        ),
        (
            1,
            2,
            LANDED,
            "T2",
            "A",
            "10/01/2026 10:14:59",
            "Dodi",
            "Wetan",
            "50.000",
            GROOM,
        ),
        (1, 4, LANDED, "T4", "", "10/01/2026 13:00:00", "Budy", "Kulon", "300", BRIDE),
        (2, 1, LANDED, "T1", "D", "12/01/2052 9:00:00", "ANI", "Wetan", "kado", "?"),
    ],
    "sheet_cursors": [(1, "Tamu", 3), (1, "Undangan", 3), (2, "Tamu", 5)],
    "forecast_rows": [
        make_reading(8, 10, "24", "Cerah", "0"),
        make_reading(9, 10, "26", "Hujan", "6"),
        make_reading(9, 13, "29", "Hujan", "2"),
        make_reading(9, 22, "23", "Cerah", "0"),
        make_reading(
            9, 10, "99", "Hujan", "5", kotkab="k ", desa="Sukorejo", lon="114.05"
        ),
    ],
    "forecast_docs": [
        (1, LANDED, '{"lokasi":{},"data":[{"cuaca":[[{},{}]]}]}'),
        (2, LANDED, '{"lokasi":{},"data":[{"cuaca":[[{}]]},5]}'),
        (3, LANDED, '{"data":[{"cuaca":[[{}]]}]}'),
        (4, LANDED, '{"data":[{}]}'),
        (5, LANDED, '{"data":[]}'),
        (6, LANDED, '{"data":'),
    ],
}

EXPECTED = {
    quality.forecast_document_audit: [
        (1, "ok", 2),
        (2, "partial", 1),
        (3, "no_location", 1),
        (4, "no_readings", 0),
        (5, "no_data", 0),
        (6, "malformed", 0),
    ],
    quality.guest_validation: [
        (2, 1, LANDED, ["bad_amount", "bad_side", "future_time"])
    ],
    quality.forecast_validation: [(date(2026, 1, 9), "temperature", 4, 1)],
    quality.forecast_coverage_gaps: [(*TAPANREJO, on_saturday(13), on_saturday(22), 2)],
    quality.column_profile: [
        ("forecast_rows", "kotkab", 5, 0, 0, 1, 2, 2),
        ("guest_rows", "kode_undangan", 5, 0, 1, 0, 3, 1),
        ("invitation_rows", "kode_undangan", 4, 0, 0, 0, 4, 1),
        ("invitation_rows", "jenis_kelamin", 4, 4, 0, 0, 0, None),
    ],
    quality.landing_audit: [
        (1, "Tamu", 4, 1, 4, 1, 3, "behind", REPLAYED),
        (1, "Undangan", 3, 0, 3, 0, 3, "level", LANDED),
        (2, "Tamu", 1, 0, 1, 0, 5, "ahead", LANDED),
        (2, "Undangan", 1, 0, 1, 0, 0, "behind", LANDED),
    ],
    quality.surrogate_key_audit: [
        (location_id("PK"), 4, 1, 1, 1),
        (location_id("Pk "), 1, 1, 1, 1),
    ],
    quality.join_fanout_audit: [("A", 1, 3, 3, 2, 0)],
    quality.sql_reconcile_marts: [
        ("attendance", SATURDAY, None, "total_kuota_undangan", 2, 3),
        ("attendance", SATURDAY, None, "total_tamu_hadir", 3, 4),
        ("finance", SATURDAY, None, "total_amplop_perempuan", 2, 3),
        ("finance", SATURDAY, None, "total_nominal_perempuan", 400, 500),
        ("finance", SATURDAY, None, "total_semua_amplop", 3, 4),
        ("finance", SATURDAY, None, "total_semua_nominal", 450, 550),
        ("hourly", SATURDAY, 10, "tamu_datang", 2, 3),
    ],
    analytics.attendance_by_reception: [
        (1, 3, 1, 2, 3, 1, 1 / 3),
        (2, 1, 1, 0, 1, 0, 1),
    ],
    analytics.invitation_status: [
        (1, "A", "Ani", "Wetan", "arrived", 2, on_saturday(10), 150),
        (1, "B", "Budi", "Kulon", "absent", 0, None, None),
        (1, "C", "Citra", "Wetan", "absent", 0, None, None),
        (2, "D", "Ani", "Wetan", "arrived", 1, MISTYPED, None),
    ],
    analytics.walk_in_matching: [(1, 4, 2, "B", 1)],
    analytics.arrival_curve: [
        (1, SATURDAY, 10, 2, 2, 2 / 3),
        (1, SATURDAY, 12, 0, 2, 2 / 3),
        (1, SATURDAY, 13, 1, 3, 1),
        (2, MISTYPED.date(), 9, 1, 1, 1),
        (2, MISTYPED.date(), 12, 0, 1, 1),
    ],
    analytics.peak_arrival_window: [(1, on_saturday(10), 2, 3), (2, MISTYPED, 1, 1)],
    analytics.gift_amount_repair: [(1, 2, "50.000", 50, 50_000)],
    analytics.corrected_gift_totals: [
        (SATURDAY, 550, 450, 450, 50_400),
        (MISTYPED.date(), 0, 0, 0, 0),
    ],
    analytics.gift_calendar_rollup: [
        ("month", 2026, 1, 1, None, 1, 4, 550, 50, 500),
        ("quarter", 2026, 1, None, None, 1, 4, 550, 50, 500),
        ("year", 2026, None, None, None, 1, 4, 550, 50, 500),
        ("weekend", None, None, None, "Weekend", 1, 4, 550, 50, 500),
        ("all", None, None, None, None, 1, 4, 550, 50, 500),
    ],
    analytics.gift_distribution: [
        (1, GROOM, 1, 50, 50, 50, 50, 0),
        (1, BRIDE, 2, 100, 100, 300, 300, 0),
    ],
    analytics.top_gift_addresses: [
        (1, 1, "Kulon", 1, 300, 2 / 3),
        (1, 2, "Wetan", 2, 150, 1 / 3),
    ],
    analytics.returning_guests: [
        ("ani", "wetan", 2, 2, 100, on_saturday(10), MISTYPED)
    ],
    analytics.guest_circles: [
        ("ani", "wetan", "ani", "wetan", 2),
        ("dodi", "wetan", "ani", "wetan", 2),
        ("budi", "kulon", "budi", "kulon", 1),
        ("budy", "kulon", "budy", "kulon", 1),
        ("citra", "wetan", "citra", "wetan", 1),
    ],
    analytics.daily_dashboard: [
        (SATURDAY, "Weekend", 4, 1, 550, 550, 10, 40.2, "Hujan"),
        (MONDAY, "Weekday", 0, 0, 0, 550, None, None, None),
    ],
    analytics.activity_calendar: [
        (
            date(2026, 1, 1),
            2026,
            1,
            1,
            1,
            5,
            "January",
            "Jan",
            "Thursday",
            "Thu",
            "Weekday",
        ),
        (
            date(2052, 1, 1),
            2052,
            1,
            1,
            1,
            2,
            "January",
            "Jan",
            "Monday",
            "Mon",
            "Weekday",
        ),
    ],
    analytics.village_daily_weather: [
        (*TAPANREJO, SATURDAY, 3, 23, 29, 26, 80, "Hujan"),
        (*SUKOREJO, SATURDAY, 1, 99, 99, 99, 80, "Hujan"),
    ],
    analytics.condition_ranking: [
        ("p", "k", SATURDAY, "Hujan", 3, 1, 0.75),
        ("p", "k", SATURDAY, "Cerah", 1, 2, 0.25),
    ],
    analytics.regional_weather_rollup: [
        ("district", "p", "k", "c", SATURDAY, 2, 4, 3, 23, 99, 44.25),
        ("regency", "p", "k", None, SATURDAY, 2, 4, 3, 23, 99, 44.25),
        ("province", "p", None, None, SATURDAY, 2, 4, 3, 23, 99, 44.25),
        ("all", None, None, None, SATURDAY, 2, 4, 3, 23, 99, 44.25),
    ],
    analytics.hourly_forecast_grid: [
        (*TAPANREJO, on_saturday(10), 26, "Hujan", False),
        (*TAPANREJO, on_saturday(11), 27, "Hujan", True),
        (*TAPANREJO, on_saturday(12), 28, "Hujan", True),
        (*TAPANREJO, on_saturday(13), 29, "Hujan", False),
        (*TAPANREJO, on_saturday(22), 23, "Cerah", False),
        (*SUKOREJO, on_saturday(10), 99, "Hujan", False),
    ],
    analytics.forecast_drift_by_lead: [("p", 48, 1, -2, 2, 1)],
    analytics.rain_spells: [
        (*TAPANREJO, on_saturday(10), on_saturday(13), 2, 8, 6),
        (*SUKOREJO, on_saturday(10), on_saturday(10), 1, 5, 5),
    ],
    analytics.rain_areas: [
        (SATURDAY, *TAPANREJO, "p|k|c|sukorejo", 2),
        (SATURDAY, *SUKOREJO, "p|k|c|sukorejo", 2),
    ],
    analytics.venue_matching: [
        (1, "exact", 0, *TAPANREJO),
        (2, "corrected", 1, *SUKOREJO),
    ],
    analytics.arrival_weather: [
        (1, 1, on_saturday(10), on_saturday(10), 26, 6, "Hujan"),
        (1, 2, on_saturday(10, 14, 59), on_saturday(10), 26, 6, "Hujan"),
        (1, 4, on_saturday(13), on_saturday(13), 29, 2, "Hujan"),
        (2, 1, MISTYPED, None, None, None, None),
    ],
    analytics.reception_eve_forecast: [
        (1, SATURDAY, 1, 0, 24, 24, parse_datetime("2026-01-08 03:00")),
        (2, MONDAY, 0, 0, None, None, None),
    ],
    analytics.turnout_by_weather: [
        ("Hujan", "Weekend", 1, 3, 1, 1, 1 / 3),
        (None, "Weekday", 1, 1, 1, 0, 1),
    ],
}

# For queries with large results, EXPECTED covers only the rows matching these filters.
RESULT_FILTERS = {
    quality.forecast_validation: "failed > 0",
    quality.column_profile: "column_name IN ('kotkab', 'kode_undangan', 'jenis_kelamin')",
    analytics.arrival_curve: "arrivals > 0 OR jam = 12",
    analytics.daily_dashboard: f"date_key IN ('{SATURDAY}', '{MONDAY}')",
    analytics.activity_calendar: "month = 1 AND day_of_month = 1",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    def collect_rows(query) -> list:
        return (
            query(spark, data_dir).filter(RESULT_FILTERS.get(query, "true")).collect()
        )

    with ThreadPoolExecutor(8) as pool:
        return {query: submit(spark, pool, collect_rows, query) for query in EXPECTED}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(results, query):
    assert_same_rows(results[query].result(), EXPECTED[query])


def test_mistyped_year_is_the_only_date_outside_the_calendar(spark, data_dir):
    unmatched_dates_df = (
        quality.calendar_gap_audit(spark, data_dir).select("date_key").distinct()
    )
    assert_same_rows(unmatched_dates_df, [(MISTYPED.date(),)])
