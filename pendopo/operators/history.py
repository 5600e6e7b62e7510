"""Change history of each key's observations over time.

Observations with the same key and timestamp are deduplicated by keeping the greatest values, with
nulls ranked lowest. A regular key is sorted in one partition after a single shuffle. A hot key is
distributed across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from pendopo.functions.clock import to_fractional_seconds
from pendopo.operators.joins import lookup_join
from pendopo.operators.ranking import greatest_per_key
from pendopo.operators.skew import HOT_KEY_MIN_ROWS, find_hot_keys, with_range_number
from pendopo.sources.scratch import materialize

_NUM_SALTS = 1024


def build_versions(
    observations: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    carry: Sequence[str] = (),
    crowded_from: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Build SCD Type 2 history with `version_no`, `valid_from` and `valid_to`.

    Each run of equal `value_cols` becomes one row. Comparisons are null-safe, and the latest
    version has a null `valid_to`. The `carry` columns come from a version's first observation; they
    break ties, but a change in them doesn't start a new version.
    """
    rows = observations.select(
        *keys,
        col(time_col).alias("valid_from"),
        struct(*value_cols).alias("_state"),
        *carry,
    )
    tiebreak_cols = ["_state", *carry]
    hot_keys = find_hot_keys(rows, keys, crowded_from)
    if hot_keys is None:
        versions = _versions_in_single_window(rows, keys, tiebreak_cols)
    else:
        regular_rows, hot_rows = (
            lookup_join(rows, hot_keys, keys, how) for how in ("left_anti", "left_semi")
        )
        versions = _versions_in_single_window(
            regular_rows, keys, tiebreak_cols
        ).unionByName(_versions_in_blocks(hot_rows, keys, tiebreak_cols, crowded_from))
    return versions.select(
        *keys, "version_no", "_state.*", *carry, "valid_from", "valid_to"
    )


def with_final_observation(
    observations: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    crowded_from: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Return the observations before each key's latest, with the latest added as struct `final`.

    `final` holds `time_col` and `value_cols`. Hot keys are salted by time, and their latest
    observation is replicated to every salt.
    """
    order_cols = [time_col, *value_cols]
    rows = observations.select(*keys, *order_cols, lit(0).alias("_salt"))
    hot_keys = find_hot_keys(rows, keys, crowded_from)
    if hot_keys is not None:
        salted = lookup_join(rows, hot_keys.withColumn("_salts", lit(_NUM_SALTS)), keys)
        salted = salted.withColumn(
            "_salt", zeroifnull(pmod(F.hash(time_col), "_salts"))
        )
        all_salts = explode(sequence(lit(0), lit(_NUM_SALTS - 1)))
        latest_rows = greatest_per_key(
            lookup_join(rows, hot_keys, keys, "left_semi"), keys, order_cols
        )
        rows = salted.drop("_salts").unionByName(
            latest_rows.withColumn("_salt", all_salts)
        )

    desc_window = Window.partitionBy(*keys, "_salt").orderBy(*map(desc, order_cols))
    final = first(struct(*order_cols)).over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    deduplicated = _drop_consecutive_duplicates(
        rows.withColumn("final", final), time_col, desc_window
    )
    return deduplicated.filter(col(time_col) < col("final")[time_col]).drop("_salt")


def _drop_consecutive_duplicates(
    rows: DataFrame, column: str, window: WindowSpec
) -> DataFrame:
    flagged = rows.withColumn(
        "_repeats", col(column).eqNullSafe(lag(column).over(window))
    )
    return flagged.filter(~col("_repeats")).drop("_repeats")


def _versions_in_single_window(
    rows: DataFrame, keys: Sequence[str], tiebreak_cols: Sequence[str]
) -> DataFrame:
    time_window = Window.partitionBy(*keys).orderBy("valid_from")
    dedup_window = Window.partitionBy(*keys).orderBy(
        "valid_from", *map(desc, tiebreak_cols)
    )
    deduplicated = _drop_consecutive_duplicates(rows, "valid_from", dedup_window)
    return _drop_consecutive_duplicates(
        deduplicated, "_state", time_window
    ).withColumns(
        {
            "version_no": row_number().over(time_window),
            "valid_to": lead("valid_from").over(time_window),
        }
    )


def _versions_in_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    tiebreak_cols: Sequence[str],
    rows_per_block: int,
) -> DataFrame:
    """Build versions within each time block, then merge them using one summary row per block."""
    block_key = [*keys, "_block"]
    deduplicated = materialize(
        greatest_per_key(rows, ["valid_from", *keys], tiebreak_cols)
    )
    seconds = to_fractional_seconds(col("valid_from"))
    block_rows = with_range_number(deduplicated, seconds, "_block", rows_per_block)
    block_versions = materialize(
        _versions_in_single_window(block_rows, block_key, tiebreak_cols)
    )
    return (
        lookup_join(
            block_versions,
            _reconcile_block_boundaries(block_versions, keys),
            block_key,
            "inner",
        )
        .filter((col("version_no") > 1) | ~col("_continues"))
        .withColumn("version_no", (col("_offset") + col("version_no")).cast("int"))
        .withColumn("valid_to", coalesce("valid_to", "_change_after_block"))
        .select(*rows.columns, "version_no", "valid_to")
    )


def _reconcile_block_boundaries(
    block_versions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the per-block metadata needed to merge a key's versions across blocks.

    `_continues` flags a block whose first version repeats the preceding state, `_offset` converts
    block-local version numbers to per-key ones, and `_change_after_block` is the time of the first
    change in a later block.
    """
    blocks = block_versions.groupBy(*keys, "_block").agg(
        count("*").alias("rows"),
        min_by("_state", "version_no").alias("opening_state"),
        max_by("_state", "version_no").alias("closing_state"),
        F.min("valid_from").alias("first_time"),
        F.min("valid_to").alias("second_time"),
    )
    asc_window = Window.partitionBy(*keys).orderBy("_block")
    desc_window = Window.partitionBy(*keys).orderBy(desc("_block"))
    is_continuation = col("_continues")
    first_change = when(is_continuation, col("second_time")).otherwise(
        col("first_time")
    )
    cumulative_versions = F.sum(col("rows") - is_continuation.cast("int")).over(
        asc_window
    )
    later_blocks_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    return blocks.withColumn(
        "_continues",
        col("opening_state").eqNullSafe(lag("closing_state").over(asc_window)),
    ).select(
        *keys,
        "_block",
        "_continues",
        (cumulative_versions - col("rows")).alias("_offset"),
        F.min(first_change).over(later_blocks_window).alias("_change_after_block"),
    )
