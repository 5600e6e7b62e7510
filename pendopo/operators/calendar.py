"""The calendar dimension. Weeks begin with Sunday as day 1, and day and month names are English."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayname,
    dayofmonth,
    dayofweek,
    explode,
    lit,
    make_date,
    month,
    monthname,
    quarter,
    sequence,
    year,
)

from pendopo.defaults import CALENDAR_END, CALENDAR_START
from pendopo.functions.clock import weekend_flag


def build_calendar(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Return one row per day from `start` to `end` inclusive, in date order."""
    days = spark.range(max((end - start).days + 1, 0), numPartitions=1)
    return days.select(*_date_attributes(date_add(lit(start), col("id").cast("int"))))


def build_calendar_for_dates(dates: DataFrame, date_col: str) -> DataFrame:
    """Return one row per day of every year that appears in `date_col`."""
    years = dates.select(year(date_col).alias("year")).distinct()
    first = make_date("year", lit(1), lit(1))
    last = make_date("year", lit(12), lit(31))
    days = years.select(explode(sequence(first, last)).alias("day"))
    return days.select(*_date_attributes(col("day")))


def _date_attributes(day: Column) -> list[Column]:
    return [
        day.alias("date_key"),
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        dayofmonth(day).alias("day_of_month"),
        dayofweek(day).alias("day_of_week"),
        date_format(day, "MMMM").alias("month_name"),
        monthname(day).alias("month_name_short"),
        date_format(day, "EEEE").alias("day_name"),
        dayname(day).alias("day_name_short"),
        weekend_flag(day).alias("weekend_flag"),
    ]
