"""Report entry points that read from a directory of input tables.

Reports that persist a table or sketch write it to `folder`, which defaults to scratch space.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from pendopo.analytics import (
    arrivals,
    attendance,
    dashboard,
    estimates,
    gifts,
    identity,
    people,
    rain,
    venues,
    weather,
)
from pendopo.defaults import RUN_TIME, VILLAGE
from pendopo.layers import current, gold, silver
from pendopo.operators.calendar import build_calendar
from pendopo.schemas import VILLAGE_DAILY_WEATHER_SCHEMA
from pendopo.sources.files import read_partitioned, store, write_partitioned
from pendopo.sources.inputs import Inputs
from pendopo.sources.scratch import resolve_output_path


def _load_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return current.current_forecasts(Inputs(spark, data_dir).forecast_rows)


def _load_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return current.arrivals(Inputs(spark, data_dir).guest_rows)


def attendance_by_reception(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count used and unused invitations, guests and walk-ins per reception."""
    inputs = Inputs(spark, data_dir)
    return attendance.attendance_by_reception(inputs.invitation_rows, inputs.guest_rows)


def invitation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invitation's status (arrived or absent), party size, first arrival and gift."""
    inputs = Inputs(spark, data_dir)
    return attendance.invitation_status(inputs.invitation_rows, inputs.guest_rows)


def walk_in_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each guest without a valid code to their most likely invitation."""
    inputs = Inputs(spark, data_dir)
    return attendance.match_walk_ins(inputs.invitation_rows, inputs.guest_rows)


def arrival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled hourly time series of arrivals for each reception day."""
    return arrivals.arrival_curve(_load_arrivals(spark, data_dir))


def peak_arrival_window(
    spark: SparkSession, data_dir: str, length: timedelta = arrivals.PEAK_WINDOW
) -> DataFrame:
    """Find each reception's busiest window (15 minutes by default), for sizing the welcome desk."""
    return arrivals.peak_window(_load_arrivals(spark, data_dir), length)


def gift_amount_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse the rupiah-formatted gift amounts that the silver layer drops or understates."""
    return gifts.repair_amounts(Inputs(spark, data_dir).guest_rows)


def corrected_gift_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily gift totals as published and as corrected for replays, errors and misparsing."""
    return gifts.corrected_totals(Inputs(spark, data_dir).guest_rows)


def gift_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up gifts by month, quarter, year, weekend or weekday, and overall."""
    finance = gold.gift_finance(silver.clean_guests(Inputs(spark, data_dir).guest_rows))
    return gifts.calendar_rollup(finance, build_calendar(spark))


def gift_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact gift quartiles and outliers per reception and side."""
    return gifts.distribution(Inputs(spark, data_dir).guest_rows)


def top_gift_addresses(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return each reception's top addresses by total gift amount."""
    return gifts.top_addresses(Inputs(spark, data_dir).guest_rows, limit)


def returning_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize visits and gifts for people who attended multiple receptions."""
    return people.returning_guests(Inputs(spark, data_dir).guest_rows)


def guest_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group people into circles of family and friends linked by shared invitation codes."""
    inputs = Inputs(spark, data_dir)
    return people.guest_circles(inputs.invitation_rows, inputs.guest_rows)


def guest_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each invitation and guest-book row to a canonical person."""
    inputs = Inputs(spark, data_dir)
    return identity.resolve_identities(inputs.invitation_rows, inputs.guest_rows)


def daily_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all four fact tables into one row per calendar day, with running gift totals."""
    inputs = Inputs(spark, data_dir)
    guests = silver.guests(inputs.guest_rows, RUN_TIME)
    invitations = silver.invitations(inputs.invitation_rows, RUN_TIME)
    return dashboard.daily_dashboard(
        build_calendar(spark), invitations, guests, inputs.forecast_rows, VILLAGE
    )


def activity_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a calendar dimension limited to years with arrivals, forecasts or receptions."""
    inputs = Inputs(spark, data_dir)
    return dashboard.activity_calendar(
        inputs.guest_rows, inputs.forecast_rows, inputs.receptions
    )


def village_daily_weather(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the daily weather fact table for all villages, partitioned by date, and read it back."""
    path = resolve_output_path(spark, folder, "village_daily_weather")
    write_partitioned(
        weather.village_daily_weather(_load_forecasts(spark, data_dir)),
        path,
        "date_key",
    )
    return read_partitioned(spark, path, VILLAGE_DAILY_WEATHER_SCHEMA)


def condition_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank weather conditions by forecast frequency for each regency and day."""
    return weather.condition_ranking(_load_forecasts(spark, data_dir))


def regional_weather_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each day's forecasts from district to country level."""
    return weather.regional_rollup(_load_forecasts(spark, data_dir))


def hourly_forecast_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate three-hourly temperatures to the hourly grain of the arrival chart."""
    return weather.interpolate_hourly(_load_forecasts(spark, data_dir))


def forecast_drift_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between earlier and final forecasts, by province and lead time."""
    return weather.drift_by_lead_time(Inputs(spark, data_dir).forecast_rows)


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find continuous periods of forecast rain for each village."""
    return rain.rain_spells(_load_forecasts(spark, data_dir))


def rain_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster neighbouring villages with substantial rain forecast on the same day."""
    return rain.rain_areas(Inputs(spark, data_dir).forecast_rows)


def venue_matching(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match each reception's manually entered venue to a forecast village."""
    inputs = Inputs(spark, data_dir)
    return venues.match_venues(inputs.receptions, inputs.forecast_rows, max_distance)


def arrival_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each arrival to the forecast for its arrival time at the reception's village."""
    inputs = Inputs(spark, data_dir)
    return venues.arrival_weather(
        _load_arrivals(spark, data_dir), inputs.receptions, inputs.forecast_rows
    )


def reception_eve_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast for each reception day as it was known a day ahead."""
    inputs = Inputs(spark, data_dir)
    return venues.day_ahead_forecast(inputs.receptions, inputs.forecast_rows)


def turnout_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnout by the venue's dominant weather and by weekend or weekday."""
    inputs = Inputs(spark, data_dir)
    return venues.turnout_by_weather(
        inputs.receptions,
        attendance_by_reception(spark, data_dir),
        inputs.forecast_rows,
    )


def approx_distinct_guests(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate distinct guest counts per day, per month and overall."""
    sketches = estimates.daily_person_sketches(Inputs(spark, data_dir).guest_rows)
    stored_sketches = store(
        sketches, resolve_output_path(spark, folder, "daily_person_sketches")
    )
    return estimates.estimate_distinct_persons(stored_sketches)


def approx_weather_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each weather measure per province and month."""
    return estimates.weather_quantiles(Inputs(spark, data_dir).forecast_rows)


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent guest addresses using bounded memory."""
    return estimates.frequent_addresses(Inputs(spark, data_dir).guest_rows)


def approx_invitation_check(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Check the codes presented by guests against a persisted Bloom filter of all invitations."""
    inputs = Inputs(spark, data_dir)
    bloom_filter = estimates.build_invitation_bloom_filter(inputs.invitation_rows)
    stored_filter = store(
        bloom_filter, resolve_output_path(spark, folder, "invitation_summary")
    )
    return estimates.probe_invitation_codes(inputs.guest_rows, stored_filter)
