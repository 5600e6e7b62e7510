"""Helpers for temporary columns, and for expensive columns that shouldn't be recomputed."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_costly_columns(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but evaluate them only once, at this point in the plan.

    Catalyst treats expressions as free: it inlines them into later filters, and drops an earlier
    `distinct` that a later one makes redundant. A generator acts as a barrier to both.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    other_cols = [name for name in rows.columns if name not in columns]
    return rows.select(*other_cols, inline(array(values)))


def parse_and_drop_nulls(
    rows: DataFrame, parsed_cols: Mapping[str, Column]
) -> DataFrame:
    """Add the parsed columns, and drop rows where any of them is null."""
    return with_costly_columns(rows, parsed_cols).dropna(subset=list(parsed_cols))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name
