"""Repartitioning into task-sized partitions, regardless of input file size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from pendopo.operators.projection import unique_column_name
from pendopo.operators.skew import split_crowded

ROWS_PER_TASK = 250_000

# Hash partitioning only balances out if each task has room for several keys.
_KEYS_PER_TASK = 4

# Spark streams shuffle writes to at most this many partitions; above that, each map task buffers
# its rows until it spills. So partitions grow to several times their size before more are added.
_STREAMING_PARTITIONS = 200
_MAX_GROWTH_FACTOR = 8


def tasks_for(rows: DataFrame) -> int:
    """Return the number of tasks needed. Runs a count, which Parquet answers from its footers."""
    return rows.count() // ROWS_PER_TASK + 1


def repartition_by_key(rows: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """Hash-partition the rows by `keys`, deriving the partition count from `tasks`.

    Adaptive execution leaves these partitions unchanged, and later per-key steps need no shuffle.
    If there are too many partitions for streaming shuffle writes, the rows are first rebalanced by
    size, so that no map task buffers a whole file.
    """
    streaming_partitions = min(tasks, _STREAMING_PARTITIONS)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(streaming_partitions, tasks // _MAX_GROWTH_FACTOR, parallelism)
    if num_partitions > _STREAMING_PARTITIONS:
        rows = repartition_by_size(rows, *keys)
    return rows.repartition(num_partitions, *keys)


def spread(
    rows: DataFrame, colocate_by: Sequence[Column | str], tasks: int
) -> DataFrame:
    """Distribute rows over as many partitions as `repartition_by_key`, however well they compress.

    Rows with equal `colocate_by` values stay together only if they share an input partition, so
    even heavily duplicated values are split up. A retried task partitions its rows the same way.
    """
    hash_col = unique_column_name(rows, "_share")
    hashed_rows = rows.withColumn(hash_col, F.hash(*colocate_by, spark_partition_id()))
    return repartition_by_key(hashed_rows, [hash_col], tasks).drop(hash_col)


def split_oversized_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of keys small enough for `repartition_by_key`, and the rest (or None)."""
    return split_crowded(rows, keys, ROWS_PER_TASK // _KEYS_PER_TASK)


def repartition_by_size(rows: DataFrame, *colocate_by: Column | str) -> DataFrame:
    """Rebalance to the advisory partition size, mostly keeping equal `colocate_by` values together.

    Scan tasks are sized in Parquet bytes, which can expand hundreds of times in a sort or hash
    table. Rebalancing on a hash gives later steps no partitioning guarantee, so adaptive execution
    can still split a large partition, even that of a single key. The initial partition count is
    capped so that scan tasks can stream their shuffle writes, regardless of the session setting.
    """
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(shuffle_partitions, _STREAMING_PARTITIONS)
    hash_col = unique_column_name(rows, "_portion")
    return (
        rows.withColumn(hash_col, F.hash(*colocate_by))
        .hint("rebalance", num_partitions, hash_col)
        .drop(hash_col)
    )
