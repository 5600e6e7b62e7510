"""Silver layer: clean bronze string columns and parse them into typed columns.

Transformations are exposed as mappings of column name to expression so that jobs needing
additional columns can reuse the same logic.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, trim

from pendopo.functions.clock import wall_clock_literal
from pendopo.functions.keys import surrogate_key
from pendopo.functions.parsing import (
    parse_double,
    parse_iso_time,
    parse_sheet_time,
    parse_integer,
)
from pendopo.functions.text import lower_trimmed, title_case_at_spaces
from pendopo.operators.projection import with_costly_columns
from pendopo.schemas import (
    AUDIT_COLUMNS,
    GUESTS_SCHEMA,
    INVITATIONS_SCHEMA,
    LOCATIONS_SCHEMA,
    LOCATION_FIELDS,
    READING_FIELDS,
    WEATHER_SCHEMA,
)


def clean_village_columns() -> dict[str, Column]:
    return {
        "provinsi": lower_trimmed("provinsi"),
        "kabupaten": lower_trimmed("kotkab"),
        "kecamatan": lower_trimmed("kecamatan"),
        "desa": lower_trimmed("desa"),
    }


def typed_measures() -> dict[str, Column]:
    return {
        "temperature": parse_integer("t"),
        "humidity": parse_integer("hu"),
        "wind_speed": parse_double("ws"),
        "precipitation": parse_double("tp"),
    }


def location_id() -> Column:
    """Build a surrogate key from the raw province and regency names.

    Villages in the same regency share a key, but each raw spelling produces a different one.
    """
    return surrogate_key("provinsi", "kotkab")


def _with_audit_timestamps(df: DataFrame, run_time: datetime) -> DataFrame:
    return df.withColumns(dict.fromkeys(AUDIT_COLUMNS, wall_clock_literal(run_time)))


def distinct_readings(bronze: DataFrame) -> DataFrame:
    """Parse readings and deduplicate them across villages and loads.

    Parsing before deduplication means only one shuffle is needed. The long surrogate key is
    hashed from its source text afterwards to keep it out of the shuffle.
    """
    typed_columns = {
        "cuaca_id": concat("local_datetime", "weather_desc"),
        "datetime": parse_iso_time("datetime"),
        "local_datetime": parse_iso_time("local_datetime"),
        **typed_measures(),
    }
    raw_readings = bronze.select(*READING_FIELDS)
    readings = (
        with_costly_columns(raw_readings, typed_columns)
        .select(*WEATHER_SCHEMA)
        .distinct()
    )
    return readings.withColumn("cuaca_id", surrogate_key("cuaca_id"))


def weather(bronze: DataFrame, run_time: datetime) -> DataFrame:
    return _with_audit_timestamps(distinct_readings(bronze), run_time)


def locations(bronze: DataFrame, run_time: datetime) -> DataFrame:
    """Clean and deduplicate locations, keeping coordinates as strings.

    Location fields repeat on every reading, so they are also deduplicated before hashing.
    """
    cleaned_columns = {
        "lokasi_id": location_id(),
        **clean_village_columns(),
        "longitude": trim("lon"),
        "latitude": trim("lat"),
        "timezone": trim("timezone"),
    }
    raw_locations = bronze.select(*LOCATION_FIELDS).distinct()
    cleaned_locations = (
        with_costly_columns(raw_locations, cleaned_columns)
        .select(*LOCATIONS_SCHEMA)
        .distinct()
    )
    return _with_audit_timestamps(cleaned_locations, run_time)


def clean_guests(df: DataFrame) -> DataFrame:
    """Clean and parse the guest book columns, leaving other columns unchanged."""
    return df.withColumns(
        {
            **{name: trim(name) for name in ("kode_undangan", "kode_tamu", "pihak")},
            **{name: title_case_at_spaces(name) for name in ("nama", "alamat")},
            "created_at": parse_sheet_time("created_at"),
            "nominal": parse_integer("nominal"),
        }
    )


def clean_invitations(df: DataFrame) -> DataFrame:
    """Clean the invitation columns, leaving other columns unchanged."""
    return df.withColumns(
        {
            **{name: trim(name) for name in ("kode_undangan", "jenis_kelamin")},
            **{name: title_case_at_spaces(name) for name in ("nama", "alamat")},
        }
    )


def guests(bronze: DataFrame, run_time: datetime) -> DataFrame:
    """Return one cleaned guest row per bronze row; `created_at` is the arrival time."""
    return clean_guests(bronze).select(
        *GUESTS_SCHEMA, wall_clock_literal(run_time).alias("updated_at")
    )


def invitations(bronze: DataFrame, run_time: datetime) -> DataFrame:
    """Return one cleaned invitation row per bronze row; `created_at` is the run time."""
    return _with_audit_timestamps(
        clean_invitations(bronze).select(*INVITATIONS_SCHEMA), run_time
    )
