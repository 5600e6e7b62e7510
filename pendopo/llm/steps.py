"""DataFrame helpers shared by several operators."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    input_file_block_start,
    input_file_name,
    monotonically_increasing_id,
    regexp_extract,
    spark_partition_id,
    struct,
)

from pendopo.operators.projection import unique_column_name
from pendopo.sources.scratch import materialize

_TASK_COUNT_THRESHOLD = 8192
# Spark part-file names contain the partition id and the file's index within that partition.
_PART_FILE_PATTERN = r"/part-(\d+)-[^/]*c(\d+)\.[^/]*$"


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def group_without_coalescing(rows: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` without AQE partition coalescing, for small but compute-heavy groups."""
    return rows.repartition(get_shuffle_partitions(rows), *keys).groupBy(*keys)


def group_by_partition_id(
    rows: DataFrame, partition_col: str, num_partitions: int
) -> GroupedData:
    """Group by a 0-based partition id, one group per task, to avoid skew from hash collisions.

    The task count is capped at the larger of the session's shuffle partitions and
    `_TASK_COUNT_THRESHOLD`; beyond that, groups are distributed evenly across tasks.
    """
    num_tasks = min(
        num_partitions, max(get_shuffle_partitions(rows), _TASK_COUNT_THRESHOLD)
    )
    return rows.repartitionById(num_tasks, partition_col).groupBy(partition_col)


def row_order(rows: DataFrame) -> Column:
    """Return a sort key that restores Spark's write order, falling back to the current row order.

    A scan assigns files to tasks by size, so a sorted table's order must be recovered from its
    file names. Rows joined from several tables have no single input file and use the fallback.
    """
    row_id = monotonically_increasing_id().alias("row")
    partition_id, file_idx = (
        regexp_extract(input_file_name(), _PART_FILE_PATTERN, n) for n in (1, 2)
    )
    write_order = struct(
        partition_id.try_cast("long").alias("part"),
        file_idx.try_cast("long").alias("file"),
        input_file_block_start().alias("split"),
        row_id,
    )
    try:
        rows.select(write_order)
    except AnalysisException:
        return struct(row_id)
    return write_order


def with_prefix_sums(
    rows: DataFrame, order: Sequence[Column | str], **value_cols: Column
) -> DataFrame:
    """Add a column per keyword argument with the exclusive prefix sum of its value in `order`.

    Rows are range-partitioned on the full sort key and summed per partition, so a frequent value in
    the leading column causes no skew. Only the per-partition totals are combined in a single task.
    """
    partition_col = unique_column_name(rows, "part")
    offsets_col = unique_column_name(rows, "starts")
    partitioned_df = materialize(
        rows.repartitionByRange(*order).withColumn(partition_col, spark_partition_id())
    )

    def sum_preceding(value: Column, window: Window) -> Column:
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    totals_df = partitioned_df.groupBy(partition_col).agg(
        *[F.sum(x).alias(name) for name, x in value_cols.items()]
    )
    global_window = Window.partitionBy(col(partition_col).isNull()).orderBy(
        partition_col
    )
    offset_exprs = [
        sum_preceding(col(name), global_window).alias(name) for name in value_cols
    ]
    offsets_df = totals_df.select(
        partition_col, struct(*offset_exprs).alias(offsets_col)
    )
    partition_window = Window.partitionBy(partition_col).orderBy(*order)
    prefix_sums = {
        name: col(offsets_col)[name] + sum_preceding(x, partition_window)
        for name, x in value_cols.items()
    }
    return (
        partitioned_df.join(broadcast(offsets_df), partition_col)
        .withColumns(prefix_sums)
        .drop(partition_col, offsets_col)
    )
