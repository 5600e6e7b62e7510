"""Keyed Parquet tables where updates rewrite only the affected weekly partitions.

Changes cluster in time: forecasts are revised for the coming days, and sheet rows are replayed or
corrected soon after they land. A table can also be bucketed by key, such as by workbook range or
regency, using the `shelf` partition column. Each bucket then has its own weekly partitions, and an
update lists, scans and rewrites only the affected buckets, regardless of the total bucket count.
"""

import json
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from pendopo.functions.clock import week_start
from pendopo.operators.joins import lookup_join
from pendopo.schemas import Columns
from pendopo.sources.files import (
    is_complete,
    read_folders,
    read_parquet,
    store,
    write_parquet,
    write_partitioned,
)
from pendopo.sources.filesystem import Location
from pendopo.sources.scratch import cached

# Takes the existing rows of the affected partitions and the changes; returns their new contents.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Compact a partition once it has at least this many files and their average size is below this.
COMPACTION_FILE_THRESHOLD = 32
SMALL_FILE_BYTES = 4 * 2**20

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class WeeklyTable:
    """A plain Parquet table partitioned by the week of `time`. Supports one writer at a time.

    If `time` is part of `key`, the affected partitions are derived from the changes. Otherwise, the
    key columns of all partitions in the bucket are scanned, and a row whose time changes moves to
    its new partition. `shelf` computes the bucket from key columns. Weekly partitions are
    identified by their relative paths.
    """

    spark: SparkSession
    path: str
    columns: Columns
    key: Sequence[str]
    time: str
    shelf: Callable[[], Column] | None = None

    def exists(self) -> bool:
        """Return whether the table's initial write has completed."""
        return is_complete(self.spark, self.path)

    def shelves(self) -> set[str]:
        """Return the names of the existing buckets."""
        return {name.removeprefix("shelf=") for name in self._folders("", "shelf=")}

    def weeks(self, buckets: Iterable[str] | None = None) -> set[str]:
        """List the existing partitions, optionally only under the given bucket path prefixes."""
        if buckets is None:
            buckets = (
                [f"{name}/" for name in self._folders("", "shelf=")]
                if self.shelf
                else [""]
            )
        return {
            bucket + week
            for bucket in buckets
            for week in self._folders(bucket, "week=")
        }

    def weeks_of(self, *dfs: DataFrame) -> set[str]:
        """Return the partitions that the rows of the given DataFrames belong to."""
        values_df = reduce(
            DataFrame.union, [df.select(*self._partitions()) for df in dfs]
        )
        distinct_df = values_df.distinct().select(
            *[col(name).cast("string") for name in values_df.columns]
        )
        return {
            "/".join(
                f"{name}={value or _NULL_PARTITION}"
                for name, value in row.asDict().items()
            )
            for row in distinct_df.collect()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in others."""
        selected = (
            self.weeks()
            if partitions is None
            else self._beside(partitions).intersection(partitions)
        )
        return read_folders(
            self.spark, [f"{self.path}/{name}" for name in selected], self.columns
        )

    def shelved_with(self, rows: DataFrame) -> DataFrame:
        """Read the existing rows in the same buckets as `rows`."""
        return self.read(self._beside(self.weeks_of(rows)) if self.shelf else None)

    def matching(self, rows: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """Return the existing rows that match `rows` on the key, or on the key subset `on`."""
        on = on or self.key
        return lookup_join(
            self.shelved_with(rows), rows.select(*on).distinct(), on, "left_semi"
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table."""
        self.recover()
        self._write(rows)

    def replace_weeks(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in `rows`, which must not be read from this table."""
        self._write(rows, keep_others=True)

    def append(self, rows: DataFrame) -> None:
        self.recover()
        self._write(rows, mode="append")

    def append_unseen(self, rows: DataFrame) -> set[str]:
        """Idempotently append rows with new keys, and return the partitions of all input rows."""
        self.recover()
        # Sorting groups repeated values together, which improves shuffle and file compression.
        rows = rows.sortWithinPartitions(self.time, *self.key)
        with cached(rows):
            partitions = self.weeks_of(rows)
            existing_df = (
                self.matching(rows) if self._needs_search() else self.read(partitions)
            )
            self.append(lookup_join(rows, existing_df, self.key, "left_anti"))
        return partitions

    def upsert(
        self, changes_df: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
    ) -> set[str]:
        """Merge changes using `deduplicate`, an idempotent function returning one row per key."""
        self.recover()
        if self._is_empty():
            # An empty table has no data to lose on failure, so the initial write skips staging.
            self.append(deduplicate(changes_df))
            return self.weeks()
        return self.merge(
            changes_df, lambda old, new: deduplicate(old.unionByName(new))
        )

    def put(self, rows: DataFrame) -> None:
        """Upsert rows with unique keys, replacing any existing rows with the same keys."""
        self.merge(
            rows,
            lambda old, new: lookup_join(old, new, self.key, "left_anti").unionByName(
                new
            ),
        )

    def merge(
        self,
        changes_df: DataFrame,
        combine: MergeFunction,
        batch_id: int | None = None,
        find_affected: Callable[[DataFrame], DataFrame] | None = None,
    ) -> set[str]:
        """Merge changes into the affected partitions and return those partitions.

        Partition overwrites aren't atomic, so the new contents are first staged next to the table.
        The next write completes an interrupted merge from the staged copy.

        If `combine` isn't idempotent, pass an increasing `batch_id` to skip replayed batches.
        `find_affected` returns the existing rows that may change; the default matches by key.
        """
        last_batch_id = self.recover()
        with cached(changes_df):
            affected_dfs = (
                [(find_affected or self.matching)(changes_df)]
                if self._needs_search()
                else []
            )
            partitions = self.weeks_of(changes_df, *affected_dfs)
            if partitions and (batch_id is None or batch_id > last_batch_id):
                merged_df = combine(self.read(partitions), changes_df)
                self._stage(
                    merged_df,
                    partitions,
                    last_batch_id if batch_id is None else batch_id,
                )
        self.recover()
        return partitions

    def compact(self, many_files: int = COMPACTION_FILE_THRESHOLD) -> None:
        """Rewrite partitions that have accumulated many small files from appends."""

        def needs_compaction(partition: str) -> bool:
            num_files, total_bytes = Location(
                self.spark, f"{self.path}/{partition}"
            ).files_and_bytes()
            return (
                num_files >= many_files and total_bytes < num_files * SMALL_FILE_BYTES
            )

        last_batch_id = self.recover()
        if partitions := set(filter(needs_compaction, self.weeks())):
            self._stage(self.read(partitions), partitions, last_batch_id)
            self.recover()

    def recover(self) -> int:
        """Commit any staged rewrite and return the ID of the last merged batch."""
        state_json = self._state_file.read_text()
        state = (
            json.loads(state_json) if state_json else {"batch_id": -1, "staged": False}
        )
        if state["staged"]:
            staged_df = read_parquet(self.spark, self._staged_rows, self.columns)
            self.replace_weeks(staged_df)
            for partition in state["emptied"]:
                write_parquet(staged_df.limit(0), f"{self.path}/{partition}")
            self._state_file.write_text(json.dumps(state | {"staged": False}))
        return state["batch_id"]

    def _partitions(self) -> list[Column]:
        week = week_start(col(self.time)).alias("week")
        return [self.shelf().alias("shelf"), week] if self.shelf else [week]

    def _folders(self, parent: str, prefix: str | tuple[str, ...]) -> list[str]:
        names = Location(self.spark, f"{self.path}/{parent}").names()
        return [name for name in names if name.startswith(prefix)]

    def _is_empty(self) -> bool:
        return not self._folders("", ("shelf=", "week="))

    def _beside(self, partitions: Iterable[str]) -> set[str]:
        """List all existing partitions in the same buckets as the given partitions."""
        return self.weeks({path.partition("week=")[0] for path in partitions})

    @property
    def _staged_rows(self) -> str:
        return f"{self.path}.merge/rows"

    @property
    def _state_file(self) -> Location:
        return Location(self.spark, f"{self.path}.merge/state.json")

    def _needs_search(self) -> bool:
        return self.time not in self.key and not self._is_empty()

    def _stage(self, rows: DataFrame, partitions: set[str], batch_id: int) -> None:
        """Stage the new contents of the given partitions and record which ones become empty."""
        staged_df = store(rows.select(*self.columns), self._staged_rows)
        existing = partitions & self._beside(partitions)
        emptied = existing - self.weeks_of(staged_df) if self._needs_search() else []
        state = {"batch_id": batch_id, "staged": True, "emptied": sorted(emptied)}
        self._state_file.write_text(json.dumps(state))

    def _write(self, rows: DataFrame, **options) -> None:
        output_df = rows.select(*self.columns, *self._partitions())
        write_partitioned(
            output_df, self.path, *output_df.columns[len(self.columns) :], **options
        )
