"""Guest arrival reports. Input is one row per arrival, as returned by `layers.current.arrivals`."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    hour,
    lit,
    map_from_entries,
    min_by,
    sequence,
    struct,
    try_element_at,
)

from pendopo.operators.timeline import with_lookahead_sum

PEAK_WINDOW = timedelta(minutes=15)


def explode_hours() -> Column:
    """Return a generator column, `jam`, with one row for each hour from 0 to 23."""
    return explode(sequence(lit(0), lit(23))).alias("jam")


def arrival_curve(arrivals: DataFrame) -> DataFrame:
    """Return 24 hourly counts with running totals for each workbook and date that has arrivals."""
    day_keys = ["book_id", "date_key"]
    hourly_counts = arrivals.groupBy(
        "book_id",
        col("created_at").cast("date").alias("date_key"),
        hour("created_at").alias("hour"),
    ).count()
    daily_counts = hourly_counts.groupBy(*day_keys).agg(
        map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour"),
        F.sum("count").alias("total"),
    )
    running_total = F.sum("arrivals").over(Window.partitionBy(*day_keys).orderBy("jam"))
    return (
        daily_counts.select("*", explode_hours())
        .withColumn("arrivals", coalesce(try_element_at("by_hour", "jam"), lit(0)))
        .withColumn("running_arrivals", running_total)
        .withColumn("running_share", col("running_arrivals") / col("total"))
        .drop("by_hour", "total")
    )


def peak_window(arrivals: DataFrame, duration: timedelta = PEAK_WINDOW) -> DataFrame:
    """Return the time window with the most arrivals for each workbook.

    Every window starts at an arrival. Ties are broken by earliest start time.
    """
    per_second = arrivals.groupBy("book_id", "created_at").count()
    windows = with_lookahead_sum(
        per_second, ["book_id"], "created_at", "count", duration, "in_window"
    )
    return windows.groupBy("book_id").agg(
        min_by("created_at", struct(-col("in_window"), "created_at")).alias(
            "window_start"
        ),
        F.max("in_window").alias("peak_arrivals"),
        F.sum("count").alias("total_arrivals"),
    )
