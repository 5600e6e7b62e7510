"""Day-level data skipping for Parquet datasets.

Spark reports filters on `timestamp_ntz` as pushed down, but Parquet skips no data for them. Files
are therefore sorted by an internal epoch-day integer column, which does enable row group and page
skipping. Files without that column are scanned in full and return the same rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, unix_date

from pendopo.schemas import Columns
from pendopo.sources.files import read_parquet

_DAY = "_day"
_NULL_DAY = -(2**31)


def collect_distinct_days(df: DataFrame, time_col: str) -> list[int]:
    """Collect the distinct epoch days in `time_col`. Null timestamps map to a sentinel day."""
    return [day for (day,) in df.select(_epoch_day(time_col)).distinct().collect()]


def is_on_days(time_col: str, days: list[int]) -> Column:
    return _epoch_day(time_col).isin(days)


def sort_partitions_by_day(df: DataFrame, time_col: str) -> DataFrame:
    """Add the epoch-day column and sort each partition by it for writing, without a shuffle."""
    return df.withColumn(_DAY, _epoch_day(time_col)).sortWithinPartitions(_DAY)


def read_days(
    spark: SparkSession, path: str, columns: Columns, time_col: str, days: list[int]
) -> DataFrame:
    df = read_parquet(spark, path, {**columns, _DAY: "int"})
    pushdown_filter = col(_DAY).isin(days) | col(_DAY).isNull()
    return df.filter(pushdown_filter & is_on_days(time_col, days)).drop(_DAY)


def _epoch_day(time_col: str) -> Column:
    return coalesce(unix_date(col(time_col).cast("date")), lit(_NULL_DAY))
