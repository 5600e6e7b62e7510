"""Curriculum data mixing, with source weights that change over the course of training.

Training runs from time 0 to 1. A source's schedule is the rate at which it supplies words, given at
evenly spaced times and linearly interpolated; its integral is the source's cumulative demand. The
source's documents are shuffled and concatenated, repeating for each epoch, and each is scheduled at
the time the demand reaches its midpoint. Sorting by that time interleaves the sources according to
their schedules.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    greatest,
    least,
    lit,
    sequence,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from pendopo.llm.steps import with_prefix_sums
from pendopo.llm.texts import word_count
from pendopo.operators.joins import lookup_join
from pendopo.operators.projection import unique_column_name
from pendopo.sources.scratch import materialize

Schedule = Sequence[float]


def document_key() -> Column:
    """Return a hash key that identifies a document even when IDs are null or duplicated."""
    return xxhash64("doc_id", "source", "text")


def measure_document_sizes(documents: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `source`, `key` and `size` in words; null text has size 0."""
    columns = (
        "doc_id",
        "source",
        document_key().alias("key"),
        word_count().alias("size"),
    )
    return materialize(documents.select(*columns))


def assign_schedules_round_robin(
    sizes: DataFrame, schedules: Sequence[Schedule]
) -> DataFrame:
    """Assign schedules round-robin to the sources, ordered by code point with nulls last."""
    order = [col("source").asc_nulls_last()]
    ranked = with_prefix_sums(sizes.select("source").distinct(), order, rank=lit(1))
    schedule_array = lit(
        [[float(weight) for weight in schedule] for schedule in schedules]
    )
    schedule_index = (col("rank") % len(schedules)).cast("int")
    return ranked.select("source", schedule_array[schedule_index].alias("schedule"))


def compute_source_targets(
    sizes: DataFrame,
    schedules: DataFrame,
    budget_fraction: float = 1.0,
    max_epochs: float = 3.0,
) -> DataFrame:
    """Add `source_size` and `target` to `schedules` (`source`, `schedule` of two or more weights).

    Allocates `budget_fraction` of all words in proportion to each source's mean weight. Targets are
    capped at `max_epochs` times the source's size, and the excess is redistributed by weight until
    all fit. A null source is treated like any other, and a source without a schedule gets 0.
    """
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        lookup_join(source_sizes, schedules.select("source", "schedule"), ["source"])
        .withColumn("schedule", coalesce("schedule", lit([0.0, 0.0])))
        .withColumn("weight", element_at(_cumulative_integral(col("schedule")), -1))
    )
    budget = budget_fraction * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    scale = 0.0
    prev_num_capped = None
    while True:
        is_capped = weight * scale >= cap
        num_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * scale, cap)).drop(
                "weight"
            )
        scale = max(scale, (budget - (capped_words or 0)) / uncapped_weight)
        prev_num_capped = num_capped


def plan_epoch_samples(
    sizes: DataFrame, targets: DataFrame, seed: int = 0
) -> DataFrame:
    """Return one row per sampled document and `epoch`, with its `position` from 0 to 1.

    Each source meets its word target exactly, so its last sample may be truncated: `words` is how
    much of the document's `size` is used. Exact duplicate rows are scheduled together, listed once
    and truncated equally. Documents without words are never sampled, and empty input gives empty
    output. The result depends on `seed`, but not on partitioning.
    """
    distinct_docs = (
        sizes.filter("size > 0").groupBy("doc_id", "source", "key", "size").count()
    )
    source_order = col("source").asc_nulls_last()
    total_words = col("size") * col("count")
    shuffle_order = [source_order, xxhash64("key", lit(seed)), "doc_id"]
    doc_offsets = with_prefix_sums(distinct_docs, shuffle_order, start=total_words)
    sources = with_prefix_sums(targets, [source_order], source_start=col("source_size"))
    sources = materialize(
        sources.withColumn("integral", _cumulative_integral(col("schedule")))
    )

    target_words = F.round("target").cast("long")
    offset = col("start") - col("source_start")
    last_epoch = call_function("div", target_words - 1 - offset, col("source_size"))
    words_before = offset + col("epoch") * col("source_size")
    words_used = least(total_words, target_words - words_before)
    return (
        lookup_join(doc_offsets, sources, ["source"], "inner")
        .filter(offset < target_words)
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("words", F.round(words_used / col("count")).cast("long"))
        .withColumn(
            "demand",
            (words_before + words_used / 2) / target_words * element_at("integral", -1),
        )
        .select(
            "doc_id",
            "source",
            "key",
            "size",
            "epoch",
            "words",
            _time().alias("position"),
        )
    )


def apply_training_order(documents: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the rows of `documents`, with any schema, once per sample and sorted by position."""
    key_col, id_col, order_col = (
        unique_column_name(documents, name) for name in ("key", "same_id", "order")
    )
    positions = samples.select(
        col("key").alias(key_col),
        col("doc_id").alias(id_col),
        struct("position", "key", "epoch").alias(order_col),
    )
    keyed = documents.withColumns({key_col: document_key(), id_col: col("doc_id")})
    return (
        lookup_join(keyed, positions, [key_col, id_col], "inner")
        .orderBy(order_col)
        .drop(key_col, id_col, order_col)
    )


def _cumulative_integral(schedule: Column) -> Column:
    """Integrate a schedule from time 0 to each of its time points with the trapezoidal rule."""
    num_segments = size(schedule) - 1

    def append_area(acc: Column, index: Column) -> Column:
        area = (schedule[index - 1] + schedule[index]) / (2 * num_segments)
        return array_append(acc, element_at(acc, -1) + area)

    return aggregate(sequence(lit(1), num_segments), array(lit(0.0)), append_area)


def _time() -> Column:
    """Find when the integral of `schedule` reaches `demand` by solving a quadratic in that segment."""
    schedule = col("schedule")
    integral = col("integral")
    demand = col("demand")
    num_segments = size(schedule) - 1
    segment = size(F.filter(integral, lambda area: area < demand)) - 1
    start_rate = schedule[segment]
    slope = schedule[segment + 1] - schedule[segment]
    remaining_area = (demand - integral[segment]) * num_segments
    rate_at_demand = sqrt(
        greatest(start_rate * start_rate + 2 * slope * remaining_area, lit(0.0))
    )
    return (segment + 2 * remaining_area / (start_rate + rate_at_demand)) / num_segments
