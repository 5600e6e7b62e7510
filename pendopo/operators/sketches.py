"""Compact approximate sketches: a Bloom filter and frequent values (heavy hitters)."""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    call_function,
    col,
    count,
    inline,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from pendopo.operators.joins import lookup_join

# A key sets one bit in each of the eight words of its block. At 25 keys per block, that takes
# under 3 bytes per key, including block indexes, with a false positive rate of about 0.03%.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 25
_BLOCKS_PER_FILE = 2_000_000

_SKETCH_MERGE_GROUPS = 256


def _block_index(keys: Sequence[str], num_blocks: int) -> Column:
    return pmod(xxhash64(*keys), lit(num_blocks))


def _bit_masks(keys: Sequence[str]) -> list[Column]:
    key_hash = xxhash64(lit("bits"), *keys)
    one = lit(1).cast("bigint")
    return [
        call_function(
            "shiftleft", one, shiftright(key_hash, 6 * word).bitwiseAND(63).cast("int")
        )
        for word in range(_WORDS_PER_BLOCK)
    ]


def build_bloom_filter(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a split-block Bloom filter of the keys, as a DataFrame with one row per block.

    The filter is built by an aggregation and probed by a join, so it never has to fit on one
    machine.
    """
    num_keys = rows.agg(approx_count_distinct(xxhash64(*keys), rsd=0.03)).first()[0]
    num_blocks = num_keys // _KEYS_PER_BLOCK + 1
    return (
        rows.groupBy(_block_index(keys, num_blocks).alias("block"))
        .agg(array(*map(bit_or, _bit_masks(keys))).alias("words"))
        .withColumn("blocks", lit(num_blocks).cast("bigint"))
        .repartition(math.ceil(num_blocks / _BLOCKS_PER_FILE), "block")
    )


def with_membership(
    rows: DataFrame, keys: Sequence[str], bloom: DataFrame, output_col: str
) -> DataFrame:
    """Flag whether the Bloom filter may contain each row's key, with no false negatives or nulls."""
    first_block = bloom.select("blocks").first()
    num_blocks = first_block["blocks"] if first_block else 1
    probed = lookup_join(
        rows.withColumn("block", _block_index(keys, num_blocks)), bloom, ["block"]
    )
    hits = [
        col("words")[word].bitwiseAND(mask) != 0
        for word, mask in enumerate(_bit_masks(keys))
    ]
    return probed.select(
        *rows.columns, reduce(operator.and_, hits).eqNullSafe(True).alias(output_col)
    )


def frequent_values(rows: DataFrame, value_col: str, share: float) -> DataFrame:
    """Find values in at least `share` of the non-null rows, with `estimated_rows` and `total_rows`.

    There are no false negatives, and no value below half of `share` is reported. The estimation
    error is under a quarter of `share`. Each task keeps a fixed number of counters, which are
    merged in two stages so that no single task has to read them all.
    """
    num_counters = math.ceil(16 / share)
    min_reported_share = 0.75 * share
    sketch = call_function("approx_top_k_accumulate", col(value_col), lit(num_counters))
    merged = call_function("approx_top_k_combine", col("sketch"), lit(num_counters))
    top_k = call_function("approx_top_k_estimate", merged, lit(math.ceil(2 / share)))
    return (
        rows.dropna(subset=[value_col])
        .withColumn("merger", spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("merger")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        # Spark can't combine zero sketches; grouping by a constant yields no group on empty input.
        .groupBy(lit("all"))
        .agg(top_k.alias("leaders"), F.sum("rows").alias("total_rows"))
        .select(inline("leaders").alias(value_col, "estimated_rows"), "total_rows")
        .filter(col("estimated_rows") >= col("total_rows") * min_reported_share)
    )
