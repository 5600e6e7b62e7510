"""Exact nearest-match search by edit distance, without an all-pairs comparison per block.

Strings are compared only within buckets that have few candidates. An oversized bucket is split by
the pigeonhole principle: if a candidate is divided into `max_distance + 1` segments, every match
contains one of them unchanged at nearly the same position. Each segment keys a smaller bucket, in
which the remainders of the two strings are still within `max_distance`, so the step can be
repeated until no bucket is oversized.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    left,
    length,
    levenshtein,
    lit,
    struct,
    substr,
    xxhash64,
)

from pendopo.functions.numbers import integer_divide
from pendopo.operators.joins import lookup_join
from pendopo.sources.scratch import keeping_only_its_result, materialize

MAX_BUCKET_CANDIDATES = 256


@keeping_only_its_result
def nearest_candidate(
    probes: DataFrame,
    candidates: DataFrame,
    block: Sequence[str],
    text: str,
    prefer: Sequence[str],
    max_distance: int,
    few: int = MAX_BUCKET_CANDIDATES,
) -> DataFrame:
    """Add `match` to each probe: its block's nearest candidate within `max_distance`, or null.

    `match` is a struct of the Levenshtein `distance` and the candidate's `prefer` columns, which
    break ties in ascending order. Rows with a null text or blocking key match nothing. Buckets
    with more than `few` candidates are split where possible. Both inputs are read more than once.
    """
    match_key = [*block, text]
    bucket_key = [*block, "_bucket"]
    initial_cols = {"_bucket": lit(0).cast("bigint"), "_rest": col(text)}
    probe_rows = probes.select(*match_key).dropna().distinct().withColumns(initial_cols)
    candidate_rows = (
        candidates.dropna(subset=match_key)
        .groupBy(*match_key)
        .agg(F.min(struct(*prefer)).alias("_preferred"))
        .withColumns(initial_cols)
        .withColumnRenamed(text, "_candidate")
    )

    pairs = []
    while not (
        oversized := _find_oversized_buckets(
            candidate_rows, bucket_key, few, max_distance
        )
    ).isEmpty():
        pairs.append(
            _join_candidates(
                probe_rows,
                lookup_join(candidate_rows, oversized, bucket_key, "left_anti"),
                bucket_key,
            )
        )
        candidate_rows = materialize(
            lookup_join(candidate_rows, oversized, bucket_key, "left_semi")
        )
        probe_rows = materialize(
            lookup_join(probe_rows, oversized, bucket_key, "left_semi").distinct()
        )
        candidate_rows = _split_by_segments(candidate_rows, max_distance, edited=False)
        probe_rows = _split_by_segments(probe_rows, max_distance, edited=True)
    pairs.append(_join_candidates(probe_rows, candidate_rows, bucket_key))

    best_matches = (
        reduce(DataFrame.unionByName, pairs)
        .withColumn("distance", levenshtein(text, "_candidate", max_distance))
        .filter(col("distance") >= 0)
        .groupBy(*match_key)
        .agg(F.min(struct("distance", "_preferred.*")).alias("match"))
    )
    return lookup_join(probes, best_matches, match_key)


def _find_oversized_buckets(
    candidate_rows: DataFrame, bucket_key: Sequence[str], few: int, max_distance: int
) -> DataFrame:
    """Return the splittable buckets that have more than `few` candidates.

    Buckets whose remainders are too short to split are already bounded by the alphabet size.
    """
    sizes = candidate_rows.groupBy(*bucket_key).agg(
        count("*").alias("_candidates"), F.max(length("_rest")).alias("_longest")
    )
    splittable = sizes.filter(
        (col("_candidates") > few) & (col("_longest") > max_distance)
    )
    return materialize(splittable.select(*bucket_key))


def _join_candidates(
    probe_rows: DataFrame, candidate_rows: DataFrame, bucket_key: Sequence[str]
) -> DataFrame:
    # Force a sort-merge join: size estimates miss the fan-out from splitting, so a broadcast is unsafe.
    return lookup_join(
        probe_rows.drop("_rest"),
        candidate_rows.drop("_rest").hint("merge"),
        bucket_key,
        "inner",
    )


def _split_by_segments(rows: DataFrame, max_distance: int, edited: bool) -> DataFrame:
    """Explode each row into one bucket per segment, removing that segment from `_rest`.

    An `edited` string may have insertions or deletions on both sides of a segment. For segment i it
    is enough to try i edits before it and the rest after (Li et al., "Pass-Join", VLDB 2012).
    """
    num_segments = max_distance + 1

    def length_deltas(max_edits: int) -> range:
        return range(-max_edits, max_edits + 1) if edited else range(1)

    placements = [
        [segment_index, delta_before, delta_after]
        for segment_index in range(num_segments)
        for delta_before in length_deltas(segment_index)
        for delta_after in length_deltas(max_distance - segment_index)
    ]
    segment_index, delta_before, delta_after = (
        col("_placement")[index] for index in range(3)
    )
    remainder = col("_rest")
    unedited_length = length(remainder) - delta_before - delta_after
    start = integer_divide(segment_index * unedited_length, num_segments) + delta_before
    end = (
        integer_divide((segment_index + 1) * unedited_length, num_segments)
        + delta_before
    )
    segment = substr(remainder, start + 1, end - start)
    return (
        rows.withColumn("_placement", explode(lit(placements)))
        .filter((unedited_length >= 0) & (start >= 0) & (end <= length(remainder)))
        .withColumns(
            {
                "_bucket": xxhash64("_bucket", unedited_length, segment_index, segment),
                "_rest": concat(left(remainder, start), substr(remainder, end + 1)),
            }
        )
        .drop("_placement")
    )
