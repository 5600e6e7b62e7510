"""Streaming sources and sinks, and runners for available-now and processing-time triggers."""

from collections.abc import Callable, Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from pendopo.schemas import Columns, to_ddl
from pendopo.sources.files import read_parquet
from pendopo.sources.filesystem import Location

# By default Spark silently skips files over a week older than the newest, such as copied archives.
_MAX_FILE_AGE = "36500d"


def _file_stream_reader(
    spark: SparkSession, folder: str, options: dict[str, str]
) -> DataStreamReader:
    Location(spark, folder).make_folder()
    return spark.readStream.options(
        recursiveFileLookup="true", maxFileAge=_MAX_FILE_AGE, **options
    )


def read_parquet_stream(
    spark: SparkSession, folder: str, columns: Columns, **options: str
) -> DataFrame:
    """Stream each Parquet file under a folder once. `maxBytesPerTrigger` limits the batch size."""
    return (
        _file_stream_reader(spark, folder, options)
        .schema(to_ddl(columns))
        .parquet(folder)
    )


def read_line_stream(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream each text file under a folder once, into the `line` column."""
    return _file_stream_reader(spark, folder, options).text(folder).toDF("line")


def read_trigger_stream(spark: SparkSession) -> DataFrame:
    """Return a stream with one row per trigger, for jobs that discover new data themselves."""
    return spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()


def for_each_batch(
    stream_df: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Build a foreachBatch writer checkpointed in `folder`. A restart may replay the last batch."""
    writer = stream_df.writeStream.foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{folder}/checkpoint")


def to_parquet(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer that appends each row to a Parquet sink exactly once."""
    options = {
        "path": path,
        "checkpointLocation": f"{path}.checkpoint",
        "compression": "snappy",
    }
    return stream_df.writeStream.format("parquet").options(**options)


def read_sink(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read the committed rows of a `to_parquet` sink, which is empty before its first batch."""
    Location(spark, path).make_folder()
    return read_parquet(spark, path, columns)


def run_available(writers: Iterable[DataStreamWriter]) -> None:
    """Run each query in turn from its checkpoint until it has processed all available data."""
    for writer in writers:
        writer.trigger(availableNow=True).start().awaitTermination()


def start_queries(
    writers: Iterable[DataStreamWriter], interval: timedelta = timedelta(minutes=1)
) -> list[StreamingQuery]:
    """Start long-running queries. Batches never overlap, and missed triggers are skipped."""
    processing_time = f"{interval.total_seconds()} seconds"
    return [
        writer.trigger(processingTime=processing_time).start() for writer in writers
    ]
