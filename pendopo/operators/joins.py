"""Joins that stay balanced when the join key is skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    month,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from pendopo.operators.projection import unique_column_name

_MONTHS = 12

# Maximum number of 64-bit words in the semi-join bitmap, regardless of the number of keys.
_SIEVE_WORDS = 1 << 20


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join of many rows to a lookup table that has one row, or a few, per key.

    Adaptive execution splits a hot key across tasks, but only if both sides come directly from a
    shuffle, which isn't the case when the lookup was just aggregated by the same key. Prefixing the
    join key with its hash forces that shuffle on each side, and provides a numeric sort key. Spark's
    own size check still decides whether to broadcast the lookup instead.
    """
    row_types, lookup_types = (
        [dict(side.dtypes)[name] for name in on] for side in (rows, lookup)
    )
    if row_types != lookup_types:
        raise TypeError(
            f"the keys {list(on)} are {row_types}, but {lookup_types} in the table"
        )

    hash_col = unique_column_name(rows, "_hash")
    hashed_rows, hashed_lookup = (
        side.withColumn(hash_col, F.hash(*on)) for side in (rows, lookup)
    )
    key_aliases = {
        name: unique_column_name(rows, f"_table_{name}") for name in (hash_col, *on)
    }
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    joined = hashed_rows.join(
        hashed_lookup.withColumnsRenamed(key_aliases), conditions, how
    )
    return joined.drop(hash_col, *key_aliases.values())


def bitmap_semi_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in `lookup`, optimized for when few rows match.

    A bounded-size bitmap filters out most unmatched rows before the shuffle, and a semi join
    removes the false positives. `lookup` is read twice.
    """
    word_col = unique_column_name(rows, "_word")
    bits_col = unique_column_name(rows, "_bits")
    key_hash = xxhash64(*on)
    word_index = pmod(shiftright(key_hash, 6), lit(_SIEVE_WORDS))
    bit_index = key_hash.bitwiseAND(63).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bitmap = lookup.groupBy(word_index.alias(word_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    probed = rows.withColumn(word_col, word_index).join(broadcast(bitmap), word_col)
    candidates = probed.filter(bit_get(bits_col, bit_index) == 1).select(*rows.columns)
    return lookup_join(candidates, lookup.select(*on).distinct(), on, "left_semi")


def cross_join_days(days: DataFrame, day: str, labels: DataFrame) -> DataFrame:
    """Cross join a daily summary with `labels`.

    The cost is proportional to the output size, and neither side is collected or assumed to be
    small: each label is replicated per month (plus 0 for null dates), which makes it an equi-join.
    """
    labels_by_month = labels.withColumn(
        "_month", explode(sequence(lit(0), lit(_MONTHS)))
    )
    days_by_month = days.withColumn("_month", coalesce(month(day), lit(0)))
    return days_by_month.join(labels_by_month, "_month").drop("_month")
