"""Replay a stored table through a streaming job for backfills or validation on historical data."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pendopo.concurrency import run_concurrently
from pendopo.functions.clock import wall_clock_literal
from pendopo.operators.slicing import split_by_time
from pendopo.sources.files import write_lines, write_parquet
from pendopo.sources.filesystem import Location
from pendopo.sources.scratch import create_scratch_folder
from pendopo.streaming.running import read_line_stream, read_parquet_stream


class Replay:
    """Delivers a table to a stream's input folder as Parquet, in batches ordered by `time`.

    Rows are split into `batches` roughly equal batches or, if `cut_at` is set, into two: rows
    before the cutoff and the rest.
    """

    def __init__(
        self,
        rows: DataFrame,
        time: str,
        batches: int = 3,
        cut_at: datetime | None = None,
    ) -> None:
        self.spark = rows.sparkSession
        self.batches = 2 if cut_at else batches
        self.inbox = create_scratch_folder(self.spark, "inbox")
        self._rows = rows
        self._time = time
        self._cut_at = cut_at
        self._waiting = create_scratch_folder(self.spark, "replay")

    def stream(self) -> DataFrame:
        return read_parquet_stream(self.spark, self.inbox, dict(self._rows.dtypes))

    def prepare(self) -> None:
        """Write all batches to a staging folder that the stream doesn't read."""
        write_tasks = [
            partial(self._write, batch_df, f"{self._waiting}/batch-{batch_index}")
            for batch_index, batch_df in enumerate(self._slices())
        ]
        run_concurrently(self.spark, *write_tasks)

    def deliver(self, batch_index: int) -> None:
        """Move the given staged batch into the input folder, if the batch exists."""
        staged_batch = Location(self.spark, f"{self._waiting}/batch-{batch_index}")
        if staged_batch.exists():
            staged_batch.move_to(
                Location(self.spark, f"{self.inbox}/batch-{batch_index}")
            )

    def _slices(self) -> Sequence[DataFrame]:
        if not self._cut_at:
            return split_by_time(self._rows, self._time, self.batches)
        is_before_cutoff = (
            col(self._time) < wall_clock_literal(self._cut_at)
        ).eqNullSafe(True)
        return self._rows.filter(is_before_cutoff), self._rows.filter(~is_before_cutoff)

    def _write(self, rows: DataFrame, path: str) -> None:
        write_parquet(rows, path)


class LineReplay(Replay):
    """Delivers the `line` column as text files."""

    def stream(self) -> DataFrame:
        return read_line_stream(self.spark, self.inbox)

    def _write(self, rows: DataFrame, path: str) -> None:
        write_lines(rows.select("line"), path)


def replay(feeds: Sequence[Replay], process_available: Callable[[], object]) -> None:
    """Deliver one batch per feed at a time, calling `process_available` after each round."""
    run_concurrently(feeds[0].spark, *[feed.prepare for feed in feeds])
    for batch_index in range(max(feed.batches for feed in feeds)):
        for feed in feeds:
            feed.deliver(batch_index)
        process_available()
