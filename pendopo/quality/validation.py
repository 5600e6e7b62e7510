"""Row-level data quality checks that quarantine invalid rows."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    forall,
    isnotnull,
    isnull,
    lit,
    size,
    trim,
    when,
)

from pendopo.concurrency import run_concurrently
from pendopo.functions.flags import true_condition_names
from pendopo.functions.parsing import parse_iso_time, parse_sheet_time, parse_integer
from pendopo.functions.text import is_blank
from pendopo.layers import silver
from pendopo.layers.bronze import with_parsed_document
from pendopo.layers.current import has_village_key, with_known_code
from pendopo.layers.landing import parse_document_envelope
from pendopo.operators.nested import flatten_levels
from pendopo.operators.projection import with_costly_columns
from pendopo.schemas import BRIDE_SIDE, GROOM_SIDE
from pendopo.sources.files import store, write_parquet
from pendopo.sources.scratch import cached

# UTC offsets, in hours, of the three Indonesian time zones.
ZONE_OFFSETS = {"Asia/Jakarta": 7, "Asia/Makassar": 8, "Asia/Jayapura": 9}

# Inclusive (min, max) bounds for each measure.
PLAUSIBLE_RANGES = {
    "temperature": (-20, 60),
    "humidity": (0, 100),
    "wind_speed": (0, float("inf")),
    "precipitation": (0, float("inf")),
}
FORECAST_RULES = ("village", "condition", "time", "zone", *PLAUSIBLE_RANGES)


def flag_guest_errors(guest_rows: DataFrame, invitation_rows: DataFrame) -> DataFrame:
    """Add a `faults` column listing each raw guest row's validation errors alphabetically."""
    guests_df = with_known_code(guest_rows, invitation_rows)
    arrival_time = parse_sheet_time("created_at")
    error_conditions = {
        "bad_amount": ~is_blank("nominal")
        & (coalesce(parse_integer("nominal"), lit(-1)) < 0),
        "bad_side": isnull("pihak") | ~trim("pihak").isin(GROOM_SIDE, BRIDE_SIDE),
        "bad_time": arrival_time.isNull(),
        "future_time": arrival_time > col("landed_at"),
        "no_guest_code": is_blank("kode_tamu"),
        "no_name": is_blank("nama"),
        "unknown_invitation": ~is_blank("kode_undangan") & ~col("code_is_known"),
    }
    flagged_df = with_costly_columns(
        guests_df, {"faults": true_condition_names(error_conditions)}
    )
    return flagged_df.select(*guest_rows.columns, "faults")


def validate_guests(
    guest_rows: DataFrame, invitation_rows: DataFrame, folder: str
) -> DataFrame:
    """Write valid rows to `accepted` and raw invalid rows to `quarantine`; return the latter."""
    has_errors = size("faults") > 0
    with cached(flag_guest_errors(guest_rows, invitation_rows)) as flagged_df:
        valid_df = silver.clean_guests(flagged_df.filter(~has_errors).drop("faults"))
        quarantined_df, _ = run_concurrently(
            guest_rows.sparkSession,
            partial(store, flagged_df.filter(has_errors), f"{folder}/quarantine"),
            partial(write_parquet, valid_df, f"{folder}/accepted"),
        )
    return quarantined_df


def flag_forecast_errors(bronze_df: DataFrame) -> DataFrame:
    """Add a `failed_rules` column listing each bronze reading's failed rules alphabetically."""
    utc_time = col("utc_time")
    local_time = col("local_time")
    expected_offset = coalesce(
        *[
            when(trim("timezone") == zone, timedelta(hours=hours))
            for zone, hours in ZONE_OFFSETS.items()
        ]
    )
    has_timestamps = utc_time.isNotNull() & local_time.isNotNull()
    checks = {
        "village": has_village_key(),
        "condition": ~is_blank("weather_desc"),
        "time": has_timestamps,
        "zone": ~has_timestamps | (local_time - utc_time == expected_offset),
        **{
            name: col(name).between(*bounds)
            for name, bounds in PLAUSIBLE_RANGES.items()
        },
    }
    typed_df = bronze_df.withColumns(
        {
            "utc_time": parse_iso_time("datetime"),
            "local_time": parse_iso_time("local_datetime"),
            **silver.typed_measures(),
        }
    )
    failed = true_condition_names(
        {rule: ~checks[rule].eqNullSafe(True) for rule in FORECAST_RULES}
    )
    flagged_df = with_costly_columns(typed_df, {"failed_rules": failed})
    return flagged_df.select(*bronze_df.columns, "failed_rules")


def validate_forecasts(bronze_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine invalid readings and return checked and failed counts per load date and rule.

    Readings are parsed only once: failure counts come from the quarantine output, and totals need
    just the `ingested_at` column.
    """
    load_date = col("ingested_at").cast("date").alias("load_date")
    invalid_df = store(
        flag_forecast_errors(bronze_df).filter(size("failed_rules") > 0),
        quarantine_path,
    )
    failure_counts_df = invalid_df.groupBy(load_date).agg(
        *[
            count_if(array_contains("failed_rules", rule)).alias(rule)
            for rule in FORECAST_RULES
        ]
    )
    return (
        bronze_df.groupBy(load_date)
        .agg(count("*").alias("checked"))
        .join(failure_counts_df, "load_date", "left")
        .fillna(0, list(FORECAST_RULES))
        .unpivot(["load_date", "checked"], list(FORECAST_RULES), "rule_name", "failed")
        .select("load_date", "rule_name", "checked", "failed")
    )


def _has_items(items: Column) -> Column:
    return coalesce(array_size(items), lit(0)) > 0


def classify_documents(responses_df: DataFrame) -> DataFrame:
    """Add each response's parse `status` and the number of bronze rows it yields (`readings`)."""
    document = col("document")
    entries = col("document.data.cuaca")
    reading_count = coalesce(array_size(flatten_levels(entries, depth=3)), lit(0))

    def is_complete_day(day: Column) -> Column:
        return _has_items(day) & forall(day, isnotnull)

    is_complete = forall(
        entries, lambda days: _has_items(days) & forall(days, is_complete_day)
    )
    # Only documents without readings are re-parsed, to detect `data` entries of any type.
    has_entries = _has_items(parse_document_envelope(col("body"))["data"])
    status = (
        when(document.isNull(), "malformed")
        .when(reading_count == 0, when(has_entries, "no_readings").otherwise("no_data"))
        .when(document["lokasi"].isNull(), "no_location")
        .when(is_complete, "ok")
        .otherwise("partial")
    )
    parsed_df = with_parsed_document(responses_df, "body")
    return parsed_df.select(
        *responses_df.columns,
        status.alias("status"),
        reading_count.cast("bigint").alias("readings"),
    )


def audit_documents(responses_df: DataFrame, folder: str) -> DataFrame:
    """Write responses with no readings to `quarantine` and return every response's status."""
    is_empty = col("readings") == 0
    status_df = classify_documents(responses_df).withColumn(
        "body", when(is_empty, col("body"))
    )
    audit_df = store(status_df, f"{folder}/audit")
    write_parquet(audit_df.filter(is_empty).drop("readings"), f"{folder}/quarantine")
    return audit_df.select("doc_id", "status", "readings")
