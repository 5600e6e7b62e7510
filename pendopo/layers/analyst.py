"""Cleaning and aggregations for analysts, which intentionally differ from the persisted tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, upper

from pendopo.functions.keys import digest
from pendopo.functions.numbers import rounded_ratio
from pendopo.functions.text import title_case_at_boundaries
from pendopo.layers import silver
from pendopo.operators.joins import cross_join_days
from pendopo.schemas import WEATHER_METRIC_COLUMNS


def _with_title_case(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "titled_nama": title_case_at_boundaries("nama"),
            "titled_alamat": title_case_at_boundaries("alamat"),
        }
    )


def clean_guests(bronze_df: DataFrame) -> DataFrame:
    """Clean guests as in silver, but also capitalize after hyphens, apostrophes and dots."""
    return silver.clean_guests(_with_title_case(bronze_df)).select(
        "kode_undangan",
        "kode_tamu",
        "created_at",
        col("titled_nama").alias("name"),
        col("titled_alamat").alias("alamat"),
        "nominal",
        "pihak",
    )


def clean_invitations(bronze_df: DataFrame) -> DataFrame:
    """Clean invitations as in silver, but also capitalize after hyphens, apostrophes and dots."""
    return silver.clean_invitations(_with_title_case(bronze_df)).select(
        "kode_undangan",
        col("titled_nama").alias("nama"),
        col("titled_alamat").alias("alamat"),
        "jenis_kelamin",
    )


def arrival_dates(guests_df: DataFrame) -> DataFrame:
    """Build a date dimension from the distinct guest arrival dates."""
    return guests_df.sparkSession.sql(
        """
        SELECT day AS key_tanggal, year(day) AS tahun, month(day) AS bulan,
               date_format(day, 'MMMM') AS nama_bulan, dayofmonth(day) AS tanggal
        FROM (SELECT DISTINCT date(created_at) AS day FROM {guests} WHERE created_at IS NOT NULL)
        ORDER BY key_tanggal
        """,
        guests=guests_df,
    )


def daily_weather(
    weather_df: DataFrame, locations_df: DataFrame, name_substring: str
) -> DataFrame:
    """Aggregate distinct readings by day and cross join with villages matching `name_substring`.

    Null timestamps form their own group. The reported condition is the last in alphabetical order.
    """
    readings_df = weather_df.select(
        col("local_datetime").cast("date").alias("date_key"),
        "weather_desc",
        "temperature",
        "humidity",
    ).distinct()
    daily_df = readings_df.groupBy("date_key").agg(
        F.min("temperature").cast("double").alias("suhu_minimum"),
        F.max("temperature").cast("double").alias("suhu_maksimum"),
        rounded_ratio(F.sum("temperature"), count("temperature")).alias(
            "rata_rata_suhu"
        ),
        rounded_ratio(F.sum("humidity"), count("humidity")).alias(
            "rata_rata_kelembapan"
        ),
        F.max("weather_desc").alias("kondisi_cuaca_dominan"),
    )
    villages_df = (
        locations_df.filter(col("desa").contains(name_substring.lower()))
        .select("desa")
        .distinct()
    )
    location_ids_df = villages_df.select(upper(digest("desa")).alias("id_lokasi"))
    joined_df = cross_join_days(daily_df, "date_key", location_ids_df)
    return joined_df.select("date_key", "id_lokasi", *WEATHER_METRIC_COLUMNS).orderBy(
        "date_key", "id_lokasi"
    )
