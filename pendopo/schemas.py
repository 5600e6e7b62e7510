"""Explicit schemas for all input tables and lake datasets. Schemas are never inferred.

Column names follow the Indonesian sources; see the README for a glossary.
"""

from collections.abc import Iterable, Mapping
from datetime import timedelta

# Maps column names to SQL types, in storage order.
Columns = Mapping[str, str]

TIME = "timestamp_ntz"


def string_columns(names: Iterable[str]) -> dict[str, str]:
    return dict.fromkeys(names, "string")


def bigint_columns(names: Iterable[str]) -> dict[str, str]:
    return dict.fromkeys(names, "bigint")


def exclude_columns(columns: Columns, *names: str) -> dict[str, str]:
    return {name: data_type for name, data_type in columns.items() if name not in names}


def to_ddl(columns: Columns) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def to_struct_ddl(columns: Columns) -> str:
    return f"struct<{to_ddl(columns)}>"


# The two sheets in a reception's workbook, and their fields.
GUEST_SHEET = "Tamu"
INVITATION_SHEET = "Undangan"
GUEST_FIELDS = (
    "kode_tamu",
    "kode_undangan",
    "created_at",
    "nama",
    "alamat",
    "nominal",
    "pihak",
)
INVITATION_FIELDS = ("kode_undangan", "nama", "alamat", "jenis_kelamin")
SHEET_FIELDS = {GUEST_SHEET: GUEST_FIELDS, INVITATION_SHEET: INVITATION_FIELDS}
SHEET_ROW_KEY = bigint_columns(["book_id", "row_no"])

# Values of `pihak`: the side of the family a guest belongs to.
GROOM_SIDE = "Laki-laki"
BRIDE_SIDE = "Perempuan"

# A forecast service response holds one location and one array of readings per day.
LOCATION_FIELDS = ("provinsi", "kotkab", "kecamatan", "desa", "lon", "lat", "timezone")
READING_FIELDS = ("datetime", "local_datetime", "t", "weather_desc", "hu", "ws", "tp")
FORECAST_FIELDS = LOCATION_FIELDS + READING_FIELDS
FORECAST_DOCUMENT = {
    "lokasi": to_struct_ddl(string_columns(LOCATION_FIELDS)),
    "data": f"array<struct<cuaca array<array<{to_struct_ddl(string_columns(READING_FIELDS))}>>>>",
}

# A village is unique only on all four key columns; a slot is a village at a given local time.
VILLAGE_KEY = ("provinsi", "kabupaten", "kecamatan", "desa")
RAW_VILLAGE_KEY = ("provinsi", "kotkab", "kecamatan", "desa")
SLOT_KEY = (*VILLAGE_KEY, "local_datetime")
SLOT_LENGTH = timedelta(hours=3)
MEASURES = ("temperature", "humidity", "wind_speed", "precipitation")
FORECAST_VALUES = (*MEASURES, "weather_desc")

INPUT_SCHEMAS: Mapping[str, Columns] = {
    "forecast_docs": {"doc_id": "bigint", "fetched_at": TIME, "body": "string"},
    "forecast_rows": {"ingested_at": TIME, **string_columns(FORECAST_FIELDS)},
    "guest_rows": {**SHEET_ROW_KEY, "landed_at": TIME, **string_columns(GUEST_FIELDS)},
    "invitation_rows": {
        **SHEET_ROW_KEY,
        "landed_at": TIME,
        **string_columns(INVITATION_FIELDS),
    },
    "guest_sheet": {**SHEET_ROW_KEY, **string_columns(GUEST_FIELDS)},
    "invitation_sheet": {**SHEET_ROW_KEY, **string_columns(INVITATION_FIELDS)},
    "sheet_cursors": {"book_id": "bigint", "sheet": "string", "last_row": "bigint"},
    "landed_lines": {
        "line_id": "bigint",
        "sheet": "string",
        "landed_at": TIME,
        "line": "string",
    },
    "receptions": {
        "book_id": "bigint",
        "held_on": "date",
        **string_columns(RAW_VILLAGE_KEY),
    },
}

AUDIT_COLUMNS = {"created_at": TIME, "updated_at": TIME}

WEATHER_SCHEMA = {
    "cuaca_id": "string",
    "datetime": TIME,
    "local_datetime": TIME,
    "temperature": "int",
    "weather_desc": "string",
    "humidity": "int",
    "wind_speed": "double",
    "precipitation": "double",
}
LOCATIONS_SCHEMA = string_columns(
    ["lokasi_id", *VILLAGE_KEY, "longitude", "latitude", "timezone"]
)
GUESTS_SCHEMA = {
    "kode_undangan": "string",
    "kode_tamu": "string",
    "created_at": TIME,
    "nama": "string",
    "alamat": "string",
    "nominal": "int",
    "pihak": "string",
}
INVITATIONS_SCHEMA = string_columns(INVITATION_FIELDS)
CALENDAR_SCHEMA = {
    "date_key": "date",
    **dict.fromkeys(["year", "quarter", "month", "day_of_month", "day_of_week"], "int"),
    **string_columns(["month_name", "month_name_short", "day_name", "day_name_short"]),
    "weekend_flag": "string",
}
ATTENDANCE_SCHEMA = {
    "date_key": "date",
    "total_kuota_undangan": "bigint",
    "total_tamu_hadir": "bigint",
    "total_tamu_undangan_belum_hadir": "bigint",
    "total_tamu_non_undangan": "bigint",
}
HOURLY_ARRIVALS_SCHEMA = {"date_key": "date", "jam": "int", "tamu_datang": "bigint"}
GIFT_FINANCE_SCHEMA = {
    "date_key": "date",
    "total_amplop_laki": "bigint",
    "total_nominal_laki": "bigint",
    "total_amplop_perempuan": "bigint",
    "total_nominal_perempuan": "bigint",
    "total_semua_amplop": "bigint",
    "total_semua_nominal": "bigint",
    "rata_rata_nominal": "double",
}
WEATHER_METRIC_COLUMNS = {
    "suhu_minimum": "int",
    "suhu_maksimum": "int",
    "rata_rata_suhu": "double",
    "rata_rata_kelembapan": "double",
    "kondisi_cuaca_dominan": "string",
}
CURRENT_FORECASTS_SCHEMA = {
    **string_columns(VILLAGE_KEY),
    "local_datetime": TIME,
    **{name: WEATHER_SCHEMA[name] for name in FORECAST_VALUES},
    "ingested_at": TIME,
}
VILLAGE_DAILY_WEATHER_SCHEMA = {
    **string_columns(VILLAGE_KEY),
    "date_key": "date",
    "slots": "bigint",
    **WEATHER_METRIC_COLUMNS,
}

# Schemas of the lake's Parquet datasets, keyed by `<layer>_<subject>`.
DATASET_SCHEMAS: Mapping[str, Columns] = {
    "bronze_weather": INPUT_SCHEMAS["forecast_rows"],
    "bronze_guests": string_columns(GUEST_FIELDS),
    "bronze_invitations": INVITATIONS_SCHEMA,
    "silver_weather": {**WEATHER_SCHEMA, **AUDIT_COLUMNS},
    "silver_locations": {**LOCATIONS_SCHEMA, **AUDIT_COLUMNS},
    "silver_guests": {**GUESTS_SCHEMA, "updated_at": TIME},
    "silver_invitations": {**INVITATIONS_SCHEMA, **AUDIT_COLUMNS},
    "gold_calendar": CALENDAR_SCHEMA,
    "gold_dim_weather": WEATHER_SCHEMA,
    "gold_dim_locations": LOCATIONS_SCHEMA,
    "gold_dim_guests": exclude_columns(GUESTS_SCHEMA, "created_at"),
    "gold_dim_invitations": INVITATIONS_SCHEMA,
    "gold_attendance": ATTENDANCE_SCHEMA,
    "gold_hourly_arrivals": HOURLY_ARRIVALS_SCHEMA,
    "gold_gift_finance": GIFT_FINANCE_SCHEMA,
    "gold_daily_weather": {
        "date_key": "date",
        "lokasi_id": "string",
        **WEATHER_METRIC_COLUMNS,
    },
}
