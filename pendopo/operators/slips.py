"""Blocking keys for matching strings that differ by a single typo."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_append,
    bit_xor,
    col,
    posexplode,
    split,
    when,
    xxhash64,
)


def with_deletion_variants(
    rows: DataFrame, text_col: str, keys: Sequence[str]
) -> DataFrame:
    """Explode each row into hashes of its full text and of every single-character deletion.

    `remainder` holds the hash, and `whole` flags the full text. Two strings share a `remainder` if
    one character was deleted, inserted, substituted or moved. Each hash is the XOR of its
    (character, position) hashes, so running XORs give all variants in time linear in the text
    length. `keys` must uniquely identify a row, and `text_col` is dropped from the output.

    Partition the input by `keys`, or a subset of them, first to avoid shuffling the exploded rows.
    """
    chars = posexplode(array_append(split(text_col, ""), "")).alias("_place", "_letter")
    other_cols = [name for name in rows.columns if name != text_col]
    window = Window.partitionBy(*keys).orderBy("_place")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_end = col("_letter") == ""

    def hash_char(shift: int) -> Column:
        return when(is_end, 0).otherwise(xxhash64("_letter", col("_place") - shift))

    prefix_hash = bit_xor(hash_char(0)).over(running_window).bitwiseXOR(hash_char(0))
    suffix_hash = (
        bit_xor(hash_char(1))
        .over(full_window)
        .bitwiseXOR(bit_xor(hash_char(1)).over(running_window))
    )
    return rows.select(*other_cols, chars).select(
        *other_cols,
        prefix_hash.bitwiseXOR(suffix_hash).alias("remainder"),
        is_end.alias("whole")
    )
