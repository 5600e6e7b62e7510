"""Gold layer: build dimensions and date-grain fact tables for dashboards from silver data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hour,
    lit,
    try_divide,
    when,
)

from pendopo.functions.numbers import rounded_ratio
from pendopo.functions.text import blank_as_null
from pendopo.operators.joins import cross_join_days
from pendopo.operators.ranking import most_frequent
from pendopo.schemas import (
    AUDIT_COLUMNS,
    BRIDE_SIDE,
    GROOM_SIDE,
    WEATHER_METRIC_COLUMNS,
)


def _date_key(timestamp_column: str) -> Column:
    return col(timestamp_column).cast("date").alias("date_key")


def _sum_where(condition: Column, value: Column) -> Column:
    return F.sum(when(condition, value).otherwise(0))


def dimension(silver_rows: DataFrame) -> DataFrame:
    """Drop `created_at` and `updated_at` from silver rows, without filtering or deduplicating."""
    return silver_rows.drop(*AUDIT_COLUMNS)


def hourly_arrivals(guests: DataFrame) -> DataFrame:
    """Count guests with a non-null guest code by arrival date and hour."""
    return (
        guests.filter(col("created_at").isNotNull())
        .groupBy(_date_key("created_at"), hour("created_at").alias("jam"))
        .agg(count("kode_tamu").alias("tamu_datang"))
    )


def gift_finance(guests: DataFrame, *further_figures: Column) -> DataFrame:
    """Aggregate gift counts and amounts by arrival date, per family side and overall.

    Supports streaming DataFrames.
    """
    side_aggs = []
    for suffix, side in (("laki", GROOM_SIDE), ("perempuan", BRIDE_SIDE)):
        is_side = col("pihak") == side
        side_aggs.append(count_if(is_side).alias(f"total_amplop_{suffix}"))
        side_aggs.append(
            _sum_where(is_side, col("nominal")).alias(f"total_nominal_{suffix}")
        )
    return (
        guests.filter(col("created_at").isNotNull())
        .groupBy(_date_key("created_at"))
        .agg(
            *side_aggs,
            count("kode_tamu").alias("total_semua_amplop"),
            F.sum("nominal").alias("total_semua_nominal"),
            try_divide(F.sum("nominal"), count("nominal")).alias("rata_rata_nominal"),
            *further_figures,
        )
    )


def attendance(
    invitations: DataFrame, guests: DataFrame, match_empty_codes: bool = True
) -> DataFrame:
    """Reconcile invitations with guests by code, counting the rows of their full outer join.

    A join key shared by m invitations and n guests produces m * n rows, and the empty code alone
    would produce a sizeable share of the Cartesian product. To avoid this join explosion, both
    sides are pre-aggregated by code and date, and the counts are multiplied. If
    `match_empty_codes` is False, empty codes are treated as null and never match.
    """
    join_key = (
        col("kode_undangan") if match_empty_codes else blank_as_null("kode_undangan")
    )
    created_date = col("created_at").cast("date")
    invitation_counts = invitations.groupBy(
        join_key.alias("issued_code"), created_date.alias("issued_on")
    ).agg(count("*").alias("invitations"))
    guest_counts = guests.groupBy(
        join_key.alias("shown_code"), created_date.alias("arrived_on")
    ).agg(count("*").alias("guests"), count("kode_tamu").alias("coded_guests"))
    invitation_key = col("issued_code")
    guest_key = col("shown_code")
    rows_per_guest = coalesce("invitations", lit(1))
    joined_count = rows_per_guest * coalesce("guests", lit(1))
    return (
        invitation_counts.join(guest_counts, invitation_key == guest_key, "full")
        .groupBy(coalesce("arrived_on", "issued_on").alias("date_key"))
        .agg(
            _sum_where(invitation_key.isNotNull(), joined_count).alias(
                "total_kuota_undangan"
            ),
            F.sum(rows_per_guest * coalesce("coded_guests", lit(0))).alias(
                "total_tamu_hadir"
            ),
            _sum_where(guest_key.isNull(), joined_count).alias(
                "total_tamu_undangan_belum_hadir"
            ),
            _sum_where(invitation_key.isNull(), joined_count).alias(
                "total_tamu_non_undangan"
            ),
        )
    )


def summarize_days(readings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute slot count, temperature range, means and modal condition per key and local date.

    Readings are pre-aggregated by weather condition and the small result is rolled up, so the mode
    and the means share a single scan.
    """
    condition_stats = (
        readings.filter(col("local_datetime").isNotNull())
        .groupBy(*keys, _date_key("local_datetime"), "weather_desc")
        .agg(
            count("*").alias("slots"),
            F.min("temperature").alias("coldest"),
            F.max("temperature").alias("warmest"),
            *[F.sum(name).alias(f"{name}_sum") for name in ("temperature", "humidity")],
            *[
                count(name).alias(f"{name}_count")
                for name in ("temperature", "humidity")
            ],
        )
    )

    def mean(measure: str) -> Column:
        return rounded_ratio(F.sum(f"{measure}_sum"), F.sum(f"{measure}_count"))

    return condition_stats.groupBy(*keys, "date_key").agg(
        F.sum("slots").alias("slots"),
        F.min("coldest").alias("suhu_minimum"),
        F.max("warmest").alias("suhu_maksimum"),
        mean("temperature").alias("rata_rata_suhu"),
        mean("humidity").alias("rata_rata_kelembapan"),
        most_frequent("weather_desc", "slots").alias("kondisi_cuaca_dominan"),
    )


def daily_weather(weather: DataFrame, locations: DataFrame, village: str) -> DataFrame:
    """Cross join the daily summary of all readings with the location IDs of `village`.

    Silver readings have no location columns, so the result is only accurate if no other village
    is loaded. Use `analytics.weather.village_daily_weather` to aggregate per village.
    """
    village_locations = locations.filter(
        (col("desa") == village) & col("lokasi_id").isNotNull()
    )
    joined = cross_join_days(
        summarize_days(weather),
        "date_key",
        village_locations.select("lokasi_id").distinct(),
    )
    return joined.select("date_key", "lokasi_id", *WEATHER_METRIC_COLUMNS)
