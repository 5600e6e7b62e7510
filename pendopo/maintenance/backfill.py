"""Backfill the finance fact table for guest rows that arrived after the daily close."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from pendopo.layers.gold import gift_finance
from pendopo.layers.silver import clean_guests
from pendopo.schemas import GIFT_FINANCE_SCHEMA
from pendopo.sources.files import read_partitioned, write_partitioned


def _is_late() -> Column:
    return col("landed_at").cast("date") > col("created_at").cast("date")


def _aggregate_finance(guests: DataFrame) -> DataFrame:
    return gift_finance(guests, count_if(_is_late()).alias("late_rows"))


def write_daily_close(guest_rows: DataFrame, path: str) -> None:
    """Write the date-partitioned fact table as of each daily close, excluding late-arriving rows."""
    write_partitioned(
        _aggregate_finance(clean_guests(guest_rows).filter(~_is_late())),
        path,
        "date_key",
    )


def backfill_late_rows(guest_rows: DataFrame, path: str) -> None:
    """Overwrite the date partitions that have late-arriving rows, leaving all others untouched."""
    restated = _aggregate_finance(clean_guests(guest_rows)).filter(col("late_rows") > 0)
    write_partitioned(restated, path, "date_key", keep_others=True)


def read_finance(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, {**GIFT_FINANCE_SCHEMA, "late_rows": "bigint"})
