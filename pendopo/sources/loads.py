"""Append-only datasets with idempotent retries of interrupted appends."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from pendopo.schemas import Columns
from pendopo.sources.files import is_complete, read_folders, read_parquet, write_parquet
from pendopo.sources.filesystem import Location

# Load 0 is reserved for the historical backfill; appends are numbered from 1.
HISTORY_LOAD = 0
_PREFIX = "load-"


def _load_name(load_id: int) -> str:
    return f"{_PREFIX}{load_id:09d}"


def load_number() -> Column:
    """Extract a row's load number from its file path. Requires a direct read of the load files."""
    digits = regexp_extract("_metadata.file_path", rf"/{_PREFIX}(\d+)/[^/]*$", 1)
    return digits.try_cast("bigint")


@dataclass(frozen=True)
class LoadFolder:
    """An append-only directory with one numbered subdirectory per load.

    Retrying an interrupted append reuses its load number and overwrites the partial output instead
    of creating duplicates. Completed loads are never modified.
    """

    spark: SparkSession
    path: str

    def load_path(self, load_id: int) -> str:
        return f"{self.path}/{_load_name(load_id)}"

    def last_load(self) -> int | None:
        """Return the number of the latest completed load, or None if there is none.

        The directory is listed only if the pointer file written by `append` is missing or stale.
        """
        pointer = self._note.read_text()
        if (
            pointer
            and self.has_finished(int(pointer))
            and not self.has_finished(int(pointer) + 1)
        ):
            return int(pointer)
        for name in reversed(Location(self.spark, self.path).names()):
            if name.startswith(_PREFIX) and is_complete(
                self.spark, f"{self.path}/{name}"
            ):
                return int(name.removeprefix(_PREFIX))
        return None

    def next_load(self) -> int:
        return (self.last_load() or HISTORY_LOAD) + 1

    def append(self, df: DataFrame, load_id: int) -> None:
        """Write a load as Parquet and record it as the latest."""
        write_parquet(df, self.load_path(load_id))
        self._note.write_text(str(load_id))

    def has_begun(self, load_id: int) -> bool:
        return Location(self.spark, self.load_path(load_id)).exists()

    def has_finished(self, load_id: int) -> bool:
        return is_complete(self.spark, self.load_path(load_id))

    def create(self) -> None:
        """Create the directory so that it reads as an empty dataset before the first load."""
        Location(self.spark, self.path).make_folder()

    def read(
        self,
        columns: Columns,
        before: int | None = None,
        reader: Callable[[SparkSession, str, Columns], DataFrame] = read_parquet,
    ) -> DataFrame:
        """Read loads numbered below `before` (default: the next load, which may be incomplete)."""
        self.create()
        load_filter = load_number() < (before or self.next_load())
        return (
            reader(self.spark, self.path, columns).filter(load_filter).select(*columns)
        )

    def read_since(self, first_load: int, columns: Columns) -> DataFrame:
        """Read the completed Parquet loads from `first_load` (inclusive) onward."""
        paths = [
            self.load_path(load_id) for load_id in range(first_load, self.next_load())
        ]
        return read_folders(self.spark, paths, columns)

    @property
    def _note(self) -> Location:
        return Location(self.spark, f"{self.path}/_NEWEST")
