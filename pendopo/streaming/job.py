"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pendopo.schemas import Columns
from pendopo.sources.catalog import ExternalTable
from pendopo.sources.filesystem import Location
from pendopo.sources.scratch import temporary_steps
from pendopo.sources.tables import WeeklyTable
from pendopo.streaming.running import for_each_batch

# At one batch per minute, tables are compacted every two hours.
COMPACT_EVERY = 120


class StreamingJob(ABC):
    """Incrementally updates an output table. Tables and checkpoints are stored in `folder`."""

    # Subfolder of the output table that `read` returns.
    RESULT: str
    # Whether batch boundaries must align with load boundaries.
    NEEDS_WHOLE_LOADS = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._tables: list[WeeklyTable] = []
        self._declared: list[ExternalTable] = []

    @abstractmethod
    def writers(self, *streams: DataFrame) -> list[DataStreamWriter]:
        """Build the writers for the input streams, in the order they must be started."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def declare(self, schema: str, name: str) -> ExternalTable:
        """Register the job's output as an external table that is refreshed after every batch."""
        location = Location(self._spark, f"{self._folder}/{self.RESULT}")
        location.make_folder()
        table = ExternalTable(schema, name, dict(self.read().dtypes), location.path)
        table.declare(self._spark)
        self._declared.append(table)
        return table

    def _refresh_declared(self) -> None:
        for table in self._declared:
            table.refresh(self._spark)

    def _table(
        self,
        name: str,
        columns: Columns,
        key: Iterable[str],
        time: str,
        shelf: Callable[[], Column] | None = None,
    ) -> WeeklyTable:
        table = WeeklyTable(
            self._spark, f"{self._folder}/{name}", columns, list(key), time, shelf
        )
        self._tables.append(table)
        return table


class MergingJob(StreamingJob):
    """A single-query job that merges each micro-batch into its tables."""

    def writers(self, *streams: DataFrame) -> list[DataStreamWriter]:
        return [for_each_batch(self.prepare(*streams), self._folder, self._run_batch)]

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply row-level transformations. Only columns selected here are read from the source."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of prepared rows. A batch may be replayed after a restart."""

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_steps():
            self.process(batch_df, batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            for table in self._tables:
                table.compact()
        self._refresh_declared()
