"""Table-backed streaming state, with idempotent updates that are safe to replay after a restart."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pendopo.sources.tables import WeeklyTable

BATCH_ID = {"batch_id": "bigint"}


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", lit(batch_id).cast("bigint"))


def record_and_filter_new_rows(
    batch_id: int, table: WeeklyTable, df: DataFrame
) -> DataFrame:
    """Record and return rows with keys not seen in earlier batches. Retries give the same rows."""
    partitions = table.append_unseen(with_batch_id(df, batch_id).select(*table.columns))
    return table.read(partitions).filter(col("batch_id") == batch_id).drop("batch_id")
