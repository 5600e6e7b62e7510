"""Top-N selection within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, isnull, min_by, struct


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top `limit` rows of each group, numbered from 1 in `rank_col`.

    For limits up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000), Spark also applies the
    limit before the shuffle, so a hot key shuffles only that many rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Deduplicate to the top row per key, ordered by the `by` columns descending, nulls last."""
    order_cols = [desc_nulls_last(name) for name in by]
    return top_per_group(rows, keys, order_cols, 1, "_place").drop("_place")


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate expression for the mode of rows that are already counted per value.

    Unlike Spark's `mode`, null counts as a value. Ties go to the smallest value, nulls last.
    """
    return min_by(value_col, struct(-col(count_col), isnull(value_col), col(value_col)))
