"""Flattening of nested arrays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, flatten, inline


def flatten_levels(nested: Column, depth: int) -> Column:
    """Flatten an array nested `depth` levels deep into a single array, skipping null subarrays."""
    for _ in range(depth - 1):
        nested = flatten(array_compact(nested))
    return nested


def explode_levels(
    rows: DataFrame, nested: Column, depth: int, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Return one row per struct nested `depth` arrays deep: the `keep` columns, then its fields.

    A null or empty array at any level produces no rows, and a null struct produces a row of nulls.
    """
    return rows.select(*keep, inline(flatten_levels(nested, depth)))
