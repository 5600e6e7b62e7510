"""Data profiling for raw string columns."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, length, lit, posexplode, trim, when


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return null, blank, padded and distinct counts and max length for each string column."""
    profile_dfs = [
        _profile_table(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, profile_dfs)


def _profile_table(df: DataFrame) -> DataFrame:
    """Profile a table in one scan, deriving all metrics from per-column value counts."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    values_df = df.select(posexplode(array(*string_cols)).alias("position", "value"))
    histogram_df = values_df.groupBy("position", "value").count()
    # Add a zero-count null so each column gets a profile row even when the table is empty.
    placeholder_df = df.sparkSession.range(len(string_cols), numPartitions=1).select(
        col("id").cast("int"), lit(None).cast("string"), lit(0)
    )
    value, trimmed = col("value"), trim("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        histogram_df.union(placeholder_df)
        .groupBy(lit(string_cols)[col("position")].alias("column_name"))
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(trimmed == "").alias("blank_count"),
            count_rows_where((trimmed != "") & (trimmed != value)).alias(
                "padded_count"
            ),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
    )
