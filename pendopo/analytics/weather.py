"""Weather analytics by village and region. `forecasts` inputs have one row per village and slot."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    grouping,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
)

from pendopo.functions.clock import SECONDS_PER_HOUR, from_seconds, to_seconds
from pendopo.functions.numbers import integer_divide, rounded_ratio
from pendopo.functions.parsing import parse_iso_time
from pendopo.layers.current import SLOT_SORT_KEY, slot_forecasts
from pendopo.layers.gold import summarize_days
from pendopo.operators.history import with_final_observation
from pendopo.operators.timeline import with_next_row
from pendopo.schemas import FORECAST_VALUES, VILLAGE_KEY


def local_date() -> Column:
    return col("local_datetime").cast("date").alias("date_key")


def is_rainy() -> Column:
    return col("precipitation") > 0


def village_daily_weather(forecasts: DataFrame) -> DataFrame:
    """Aggregate forecasts into a weather fact table with one row per village and day."""
    return summarize_days(forecasts, VILLAGE_KEY)


def condition_ranking(forecasts: DataFrame) -> DataFrame:
    """Rank weather conditions by descending forecast frequency for each regency and day."""
    regency_key = ["provinsi", "kabupaten"]
    regency_day_window = Window.partitionBy(*regency_key, "date_key")
    rank_window = regency_day_window.orderBy(
        desc("slots"), asc_nulls_last("weather_desc")
    )
    return (
        forecasts.groupBy(*regency_key, local_date(), "weather_desc")
        .agg(count("*").alias("slots"))
        .withColumn("place", row_number().over(rank_window))
        .withColumn("share", col("slots") / F.sum("slots").over(regency_day_window))
    )


def regional_rollup(forecasts: DataFrame) -> DataFrame:
    """Roll up daily weather metrics to district, regency, province and country level.

    Pre-aggregating slots by village and day turns the distinct count of villages into a plain count.
    """
    village_days = forecasts.groupBy(*VILLAGE_KEY, local_date()).agg(
        count("*").alias("slots"),
        count_if(is_rainy()).alias("rainy_slots"),
        F.min("temperature").alias("coldest"),
        F.max("temperature").alias("warmest"),
        F.sum("temperature").alias("degrees"),
        count("temperature").alias("temperatures"),
    )
    region_columns = ["provinsi", "kabupaten", "kecamatan"]
    levels = ["all", "province", "regency", "district"]
    grouping_sets = [
        [*region_columns[:depth], "date_key"] for depth in range(len(levels))
    ]
    depth = len(region_columns) - sum(grouping(name) for name in region_columns)
    return (
        village_days.groupingSets(grouping_sets, *region_columns, "date_key")
        .agg(
            lit(levels)[depth].alias("level"),
            struct(
                count("*").alias("villages"),
                F.sum("slots").alias("slots"),
                F.sum("rainy_slots").alias("rainy_slots"),
                F.min("coldest").alias("min_temperature"),
                F.max("warmest").alias("max_temperature"),
                try_divide(F.sum("degrees"), F.sum("temperatures")).alias(
                    "mean_temperature"
                ),
            ).alias("figures"),
        )
        .select("level", *region_columns, "date_key", "figures.*")
    )


def interpolate_hourly(
    forecasts: DataFrame, max_gap: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Linearly interpolate hourly temperatures between non-null slots at most `max_gap` apart."""
    valid_slots = forecasts.dropna(subset=["temperature"])
    spans = with_next_row(
        valid_slots, VILLAGE_KEY, "local_datetime", max_gap, carry=["temperature"]
    )

    # A slot with no successor spans one second, so it yields a row only if it starts on the hour.
    start = to_seconds(col("local_datetime"))
    end = coalesce(to_seconds(col("next.local_datetime")), start + 1)
    spans = spans.withColumns({"start": start, "end": end})
    start = col("start")
    end = col("end")
    grid_time = col("second")
    hourly_grid = sequence(
        start - start % SECONDS_PER_HOUR, end - 1, lit(SECONDS_PER_HOUR)
    )
    start_temp = col("temperature")
    end_temp = coalesce("next.temperature", "temperature")
    weighted_sum = start_temp * (end - grid_time) + end_temp * (grid_time - start)
    return (
        spans.withColumn("second", explode(hourly_grid))
        .filter(grid_time >= start)
        .select(
            *VILLAGE_KEY,
            from_seconds(grid_time).alias("local_hour"),
            rounded_ratio(weighted_sum, end - start).alias("temperature"),
            "weather_desc",
            (grid_time > start).alias("interpolated"),
        )
    )


def drift_by_lead_time(bronze: DataFrame, step_hours: int = 12) -> DataFrame:
    """Measure drift between each slot's earlier and final forecasts, by province and lead time."""
    forecast_history = slot_forecasts(
        bronze, keep=[parse_iso_time("datetime").alias("starts_at")]
    )
    earlier_forecasts = with_final_observation(
        forecast_history, SLOT_SORT_KEY, "ingested_at", [*FORECAST_VALUES, "starts_at"]
    )

    lead_seconds = (col("starts_at") - col("ingested_at")).cast("bigint")
    lead_hours = (
        integer_divide(lead_seconds, step_hours * SECONDS_PER_HOUR) * step_hours
    )
    temperature_error = col("temperature").cast("bigint") - col("final.temperature")
    condition_changed = ~col("weather_desc").eqNullSafe(col("final.weather_desc"))
    return (
        earlier_forecasts.filter(col("starts_at") >= col("ingested_at"))
        .groupBy("provinsi", lead_hours.cast("int").alias("lead_hours"))
        .agg(
            count("*").alias("forecasts"),
            avg(temperature_error).alias("temperature_bias"),
            avg(F.abs(temperature_error)).alias("temperature_mae"),
            count_if(condition_changed).alias("condition_changes"),
        )
    )
