"""Operators along each key's time axis that never sort a key's whole history in one task."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from pendopo.functions.clock import period_number, to_seconds

_BLOCK_DURATION = timedelta(days=7)


def _to_overlapping_blocks(
    rows: DataFrame, keys: Sequence[str], time: str, reach: timedelta
) -> tuple[DataFrame, WindowSpec]:
    """Cut time into blocks, each with a copy of what follows it within `reach`.

    A window over one block then sees all that its own rows may look ahead to. `_own_rows` takes
    the copies out again.
    """
    length = max(_BLOCK_DURATION, reach)
    own = period_number(col(time), length)
    earlier = period_number(col(time) - reach, length)
    blocked = rows.select(
        "*",
        to_seconds(col(time)).alias("_second"),
        own.alias("_own_block"),
        explode(sequence(earlier, own)).alias("_block"),
    )
    return blocked, Window.partitionBy(*keys, "_block").orderBy("_second")


def _drop_overlap_rows(blocked: DataFrame) -> DataFrame:
    own = blocked.filter(col("_block") == col("_own_block"))
    return own.drop("_block", "_own_block", "_second")


def with_next_row(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    within: timedelta,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add `next`: a struct of `time` and `carry` from the key's following row.

    It is null if no row follows at most `within` later. Times must be distinct within a key.
    """
    blocked, window = _to_overlapping_blocks(rows, keys, time, within)
    following = lead(struct(time, *carry)).over(window)
    near = col("next")[time] <= col(time) + within
    return _drop_overlap_rows(blocked.withColumn("next", following)).withColumn(
        "next", when(near, col("next"))
    )


def with_lookahead_sum(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    length: timedelta,
    name: str,
) -> DataFrame:
    """Add the key's sum of `value` from the row's second until just before `length` later."""
    blocked, window = _to_overlapping_blocks(rows, keys, time, length)

    def sum_until(offset: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, offset)
        return coalesce(F.sum(value).over(frame), lit(0))

    # Growing frames are summed incrementally; a sliding one would be summed anew for every row.
    ahead = sum_until(int(length.total_seconds()) - 1) - sum_until(-1)
    return _drop_overlap_rows(blocked.withColumn(name, ahead))


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap: timedelta,
    combine: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge a key's time spans that overlap or lie at most `gap` apart.

    An event is a span that ends where it starts. `combine` gives each further column an aggregate
    that can be applied to its own results, such as `sum` or `max`.

    Spans that start in the same gap-long cell always merge, so they are aggregated first. What is
    then sorted per key is one row per cell, however many events the key has.
    """
    merged = [F.min(start).alias(start), F.max(end).alias(end)]
    merged += [aggregate(name).alias(name) for name, aggregate in combine.items()]
    cell = period_number(col(start), gap) if gap >= timedelta(seconds=1) else col(start)
    cells = spans.groupBy(*keys, cell.alias("_cell")).agg(*merged)

    in_order = Window.partitionBy(*keys).orderBy("_cell")
    reached = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        cells.withColumn("_after_gap", col(start) > reached + gap)
        .withColumn("_run", count_if("_after_gap").over(in_order))
        .groupBy(*keys, "_run")
        .agg(*merged)
        .drop("_run")
    )
