"""Venue matching and weather analytics for each reception's village."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_sub,
    explode,
    sequence,
    struct,
    when,
)

from pendopo.analytics.weather import is_rainy, village_daily_weather
from pendopo.functions.clock import period_number, weekend_flag
from pendopo.functions.text import null_as_empty
from pendopo.layers.current import has_village_key, newest_per_slot, slot_forecasts
from pendopo.layers.silver import clean_village_columns
from pendopo.operators.fuzzy import nearest_candidate
from pendopo.operators.joins import lookup_join
from pendopo.operators.projection import with_costly_columns
from pendopo.operators.timeline import with_next_row
from pendopo.schemas import RAW_VILLAGE_KEY, SLOT_LENGTH, VILLAGE_KEY
from pendopo.sources.scratch import materialize

_VENUE_DAY_KEY = [*VILLAGE_KEY, "held_on"]
_HOUR = timedelta(hours=1)


def clean_venues(receptions: DataFrame) -> DataFrame:
    """Normalize the receptions' manually entered village names using the same rules as forecasts."""
    return receptions.withColumns(clean_village_columns()).select(
        "book_id", "held_on", *VILLAGE_KEY
    )


def _full_name() -> Column:
    return concat_ws("|", *[null_as_empty(col(part)) for part in VILLAGE_KEY])


def match_venues(
    receptions: DataFrame, bronze: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Match each reception to a forecast village, with status `exact`, `corrected` or `unknown`.

    A corrected match allows up to `max_distance` edits across the four concatenated name parts.
    Ties are broken by village name in ascending order.
    """
    raw_villages = bronze.filter(has_village_key()).select(*RAW_VILLAGE_KEY).distinct()
    cleaned = (
        with_costly_columns(raw_villages, clean_village_columns())
        .select(*VILLAGE_KEY)
        .distinct()
    )
    villages = materialize(cleaned.withColumn("name", _full_name()))
    venue_names = clean_venues(receptions).select("book_id", _full_name().alias("name"))
    matched = nearest_candidate(
        venue_names, villages, [], "name", VILLAGE_KEY, max_distance
    )
    distance = col("match.distance")
    status = (
        when(distance == 0, "exact")
        .when(distance > 0, "corrected")
        .otherwise("unknown")
    )
    return matched.select("book_id", status.alias("status"), "match.*")


def _forecasts_for(venue_days: DataFrame, bronze: DataFrame) -> DataFrame:
    """Filter forecasts to the given villages and days, so that only those need to be ranked.

    Materializing the join keys gives Spark their size, so it can broadcast them when small enough.
    """
    venue_day_keys = materialize(venue_days.select(*_VENUE_DAY_KEY).dropna().distinct())
    forecasts = slot_forecasts(bronze).withColumn(
        "held_on", col("local_datetime").cast("date")
    )
    return lookup_join(forecasts, venue_day_keys, _VENUE_DAY_KEY, "left_semi")


def arrival_weather(
    arrivals: DataFrame,
    receptions: DataFrame,
    bronze: DataFrame,
    slot_length: timedelta = SLOT_LENGTH,
) -> DataFrame:
    """As-of join each arrival to its venue's latest slot starting less than `slot_length` earlier.

    This is a range join binned by hour: each slot's validity interval is exploded into the clock
    hours it overlaps, per workbook. An arrival is compared only with the slots in its own hour, of
    which at most one matches. Including the hour in the join key also reduces skew from busy
    workbooks.
    """
    arrival_time = col("created_at")
    slot_start = col("local_datetime")
    binned_arrivals = materialize(
        arrivals.withColumn("hour", period_number(arrival_time, _HOUR))
    )
    arrival_hours = (
        binned_arrivals.groupBy("book_id", "hour")
        .agg(F.min(arrival_time).alias("created_at"))
        .join(clean_venues(receptions).drop("held_on"), "book_id")
    )
    days = sequence(
        (arrival_time - slot_length).cast("date"), arrival_time.cast("date")
    )
    forecasts = _forecasts_for(
        arrival_hours.withColumn("held_on", explode(days)), bronze
    )

    slot_end = coalesce("next.local_datetime", slot_start + slot_length)
    slot_hours = sequence(
        period_number(slot_start, _HOUR),
        period_number(slot_end - timedelta(microseconds=1), _HOUR),
    )
    forecast_columns = [
        "local_datetime",
        "temperature",
        "precipitation",
        "weather_desc",
    ]
    slots = (
        with_next_row(
            newest_per_slot(forecasts), VILLAGE_KEY, "local_datetime", slot_length
        )
        .select("*", slot_end.alias("ends"), explode(slot_hours).alias("hour"))
        .join(arrival_hours, [*VILLAGE_KEY, "hour"])
        .select(struct("book_id", "hour").alias("covers"), "ends", *forecast_columns)
    )
    is_same_bin = struct("book_id", "hour") == col("covers")
    join_condition = (
        is_same_bin & (slot_start <= arrival_time) & (arrival_time < col("ends"))
    )
    return binned_arrivals.join(slots, join_condition, "left").select(
        *arrivals.columns, *forecast_columns
    )


def day_ahead_forecast(receptions: DataFrame, bronze: DataFrame) -> DataFrame:
    """Summarize each reception day's forecast as of the start of the previous day.

    The cutoff is derived from the slot's own date, so later loads are filtered out before ranking,
    and receptions with the same venue and day share one aggregation.
    """
    venue_days = clean_venues(receptions).dropna(subset=["held_on"])
    cutoff = date_sub("held_on", 1).cast("timestamp_ntz")
    as_of_forecasts = newest_per_slot(
        _forecasts_for(venue_days, bronze).filter(col("ingested_at") < cutoff)
    )
    aggregations = {
        "slots": count("*"),
        "rainy_slots": count_if(is_rainy()),
        "min_temperature": F.min("temperature"),
        "max_temperature": F.max("temperature"),
        "known_at": F.max("ingested_at"),
    }
    daily_forecasts = as_of_forecasts.groupBy(*_VENUE_DAY_KEY).agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    return (
        lookup_join(venue_days, daily_forecasts, _VENUE_DAY_KEY)
        .fillna(0, ["slots", "rainy_slots"])
        .select("book_id", "held_on", *aggregations)
    )


def turnout_by_weather(
    receptions: DataFrame, attendance: DataFrame, bronze: DataFrame
) -> DataFrame:
    """Compute turnout by the venue's dominant weather and by weekend or weekday.

    `attendance` has one row per reception. Receptions with no invitations or no guests are excluded.
    """
    eligible_receptions = attendance.filter(
        (col("invited") > 0) & (col("guests") > 0)
    ).join(clean_venues(receptions).dropna(subset=["held_on"]), "book_id")
    forecasts = newest_per_slot(_forecasts_for(clean_venues(receptions), bronze))
    weather = village_daily_weather(forecasts).select(
        *VILLAGE_KEY,
        col("date_key").alias("held_on"),
        col("kondisi_cuaca_dominan").alias("weather"),
    )
    return (
        lookup_join(eligible_receptions, weather, _VENUE_DAY_KEY)
        .groupBy("weather", weekend_flag("held_on").alias("weekend_flag"))
        .agg(
            count("*").alias("receptions"),
            *[F.sum(name).alias(name) for name in ("invited", "attended", "walk_ins")],
        )
        .withColumn("turnout", col("attended") / col("invited"))
    )
