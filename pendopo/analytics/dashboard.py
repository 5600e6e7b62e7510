"""Dashboard datasets: daily metrics for all four fact tables and a calendar covering the data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hour,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from pendopo.functions.parsing import parse_iso_time, parse_sheet_time
from pendopo.layers import gold, silver
from pendopo.operators.calendar import build_calendar_for_dates
from pendopo.operators.projection import with_costly_columns

_ZERO_FILL_COLUMNS = [
    "total_tamu_hadir",
    "total_tamu_non_undangan",
    "total_semua_nominal",
]
_WEATHER_COLUMNS = ["rata_rata_suhu", "kondisi_cuaca_dominan"]


def _daily_reception_metrics(invitations: DataFrame, guests: DataFrame) -> DataFrame:
    """Compute the metrics of the three reception fact tables in a single pass.

    Rows are aggregated by code and hour, then by hour, then by day. As in the attendance fact
    table, rows without an arrival time fall back to the invitation date, and an invitation
    without a code counts as a walk-in.
    """
    created_at = col("created_at")
    issued_code = col("issued_code")
    code_counts = invitations.groupBy("kode_undangan", created_at.cast("date")).count()
    code_counts = code_counts.toDF("issued_code", "issued_on", "invitations")
    walk_ins = when(issued_code.isNull(), coalesce("guests", "invitations"))
    return (
        with_costly_columns(
            guests, {"date_key": created_at.cast("date"), "jam": hour(created_at)}
        )
        .groupBy("kode_undangan", "date_key", "jam")
        .agg(
            count("*").alias("guests"),
            count("kode_tamu").alias("coded"),
            F.sum(when(isnotnull("jam"), col("nominal"))).alias("nominal"),
        )
        .join(code_counts, col("kode_undangan") == issued_code, "full")
        .groupBy(coalesce("date_key", "issued_on").alias("date_key"), "jam")
        .agg(
            F.sum("coded").alias("coded"),
            F.sum(col("coded") * coalesce("invitations", lit(1))).alias(
                "total_tamu_hadir"
            ),
            F.sum(walk_ins).alias("total_tamu_non_undangan"),
            F.sum("nominal").alias("total_semua_nominal"),
        )
        .groupBy("date_key")
        .agg(
            *[F.sum(name).alias(name) for name in _ZERO_FILL_COLUMNS],
            min_by("jam", struct(isnull("jam"), -col("coded"), "jam")).alias(
                "peak_hour"
            ),
        )
    )


def _daily_weather_metrics(bronze: DataFrame, village: str) -> DataFrame:
    """Return the daily weather facts without IDs, or no rows if the village has no location ID."""
    has_id = isnotnull("provinsi") & isnotnull("kotkab")
    is_known = not bronze.filter(
        has_id & (silver.clean_village_columns()["desa"] == village)
    ).isEmpty()
    return gold.summarize_days(silver.distinct_readings(bronze)).filter(lit(is_known))


def daily_dashboard(
    calendar: DataFrame,
    invitations: DataFrame,
    guests: DataFrame,
    bronze: DataFrame,
    village: str,
) -> DataFrame:
    """Return one row per calendar day with the metrics of the four gold fact tables.

    Takes the silver sheets and bronze weather data, and aggregates each input once.
    """
    daily = calendar
    for fact in (
        _daily_reception_metrics(invitations, guests),
        _daily_weather_metrics(bronze, village),
    ):
        daily = daily.join(fact, "date_key", "left")
    # An unpartitioned window is safe: there is one row per calendar day regardless of data volume.
    running_window = Window.orderBy("date_key")
    return daily.fillna(0, _ZERO_FILL_COLUMNS).select(
        "date_key",
        "weekend_flag",
        *_ZERO_FILL_COLUMNS,
        F.sum("total_semua_nominal").over(running_window).alias("running_nominal"),
        "peak_hour",
        *_WEATHER_COLUMNS,
    )


def activity_calendar(
    guest_rows: DataFrame, bronze: DataFrame, receptions: DataFrame
) -> DataFrame:
    """Build a calendar covering every year with an arrival, a forecast or a reception."""
    raw_times = bronze.select("local_datetime").distinct()
    slots = with_costly_columns(
        raw_times, {"day": parse_iso_time("local_datetime").cast("date")}
    )
    arrival_dates = guest_rows.select(parse_sheet_time("created_at").cast("date"))
    dates = slots.select("day").union(arrival_dates).union(receptions.select("held_on"))
    return build_calendar_for_dates(dates, "day")
