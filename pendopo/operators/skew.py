"""Detection and splitting of hot keys that are too large for one task.

Adaptive execution handles skew in joins, but not in windows. Detection here is approximate, and
affects only how work is partitioned, never the results.
"""

from collections.abc import Sequence

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from pendopo.operators.joins import lookup_join
from pendopo.sources.scratch import materialize

# Approximate row count at which a key is considered hot, regardless of table size.
HOT_KEY_MIN_ROWS = 50_000

# Expected number of sampled rows for a key right at the hot key threshold.
_SAMPLED_ROWS = 200
_MAX_RANGES = 4096


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], min_rows: int = HOT_KEY_MIN_ROWS
) -> DataFrame | None:
    """Return the hot keys, or None if there are none. Only a small sample is shuffled."""
    fraction = min(_SAMPLED_ROWS / min_rows, 1.0)
    counts = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(count("*").alias("_rows"))
    )
    hot_keys = materialize(
        counts.filter(col("_rows") >= fraction * min_rows).select(*keys)
    )
    return None if hot_keys.isEmpty() else hot_keys


def split_crowded(
    rows: DataFrame, keys: Sequence[str], min_rows: int = HOT_KEY_MIN_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split into regular-key rows and hot-key rows (or None). The input is read more than once."""
    hot_keys = find_hot_keys(rows, keys, min_rows)
    if hot_keys is None:
        return rows, None
    return lookup_join(rows, hot_keys, keys, "left_anti"), lookup_join(
        rows, hot_keys, keys, "left_semi"
    )


def with_range_number(
    rows: DataFrame,
    sort_key: Column,
    output_col: str,
    rows_per_range: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Bucket rows by a numeric `sort_key` into similar-sized ranges, numbered in ascending order.

    The input is read more than once.
    """
    num_ranges = min(rows.count() // rows_per_range + 2, _MAX_RANGES)
    keyed_rows = rows.withColumn("_position", sort_key.cast("double"))
    discretizer = QuantileDiscretizer(
        numBuckets=num_ranges,
        relativeError=0.25 / num_ranges,
        inputCol="_position",
        outputCol=output_col,
    )
    return discretizer.fit(keyed_rows).transform(keyed_rows).drop("_position")
