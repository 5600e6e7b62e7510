"""Exact quantiles of integers, without buffering or sorting a group's values in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, when

from pendopo.operators.joins import lookup_join

# A 32-bit range splits into at most 65,536 buckets of at most 65,536 values.
_BUCKET_BITS = 16


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """For each key and named probability p, return the value at ascending rank ceil(p * n).

    `histogram` has one row per key and value. A value's rank is its cumulative count within its
    bucket plus the size of all lower buckets, so both windows have a bounded partition size.
    """
    bucket_key = [*keys, "_bucket"]
    bucketed = histogram.withColumn("_bucket", shiftright(value_col, _BUCKET_BITS))
    key_window = Window.partitionBy(*keys)
    buckets = (
        bucketed.groupBy(*bucket_key)
        .agg(F.sum(count_col).alias("_size"))
        .select(
            *bucket_key,
            (F.sum("_size").over(key_window.orderBy("_bucket")) - col("_size")).alias(
                "_below"
            ),
            F.sum("_size").over(key_window).alias("_total"),
        )
    )
    rank_in_bucket = F.sum(count_col).over(
        Window.partitionBy(*bucket_key).orderBy(value_col)
    )
    ranked = lookup_join(
        bucketed.withColumn("_in_bucket", rank_in_bucket), buckets, bucket_key, "inner"
    )
    rank = col("_below") + col("_in_bucket")
    quantiles = []
    for name, probability in probabilities.items():
        meets_quantile = (
            rank * probability.denominator >= col("_total") * probability.numerator
        )
        quantiles.append(F.min(when(meets_quantile, col(value_col))).alias(name))
    return ranked.groupBy(*keys).agg(*quantiles)
