"""Splitting of a table into time slices for incremental loads."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, percentile_approx

from pendopo.functions.clock import wall_clock_literal

# `percentile_approx` accuracy: slice boundaries are off by at most 1% of the rows.
_ACCURACY = 100


def split_by_time(rows: DataFrame, time_col: str, num_slices: int) -> list[DataFrame]:
    """Split rows by time into `num_slices` similar-sized slices, or one if no row has a timestamp.

    Equal timestamps stay together, and nulls go into the first slice. Each slice is a range
    filter, which lets a scan skip the files of the other slices.
    """
    quantiles = [index / num_slices for index in range(1, num_slices)]
    boundaries = (
        rows.agg(percentile_approx(time_col, quantiles, _ACCURACY)).first()[0]
        if quantiles
        else None
    )
    if not boundaries:
        return [rows]
    is_after = [col(time_col) > wall_clock_literal(boundary) for boundary in boundaries]
    is_between = [
        after_start & ~after_end for after_start, after_end in pairwise(is_after)
    ]
    return list(
        map(rows.where, [isnull(time_col) | ~is_after[0], *is_between, is_after[-1]])
    )
