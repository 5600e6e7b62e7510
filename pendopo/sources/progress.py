"""Checkpointed loader state whose size is independent of the number of loads."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pendopo.schemas import Columns
from pendopo.sources.files import read_folders, write_parquet
from pendopo.sources.filesystem import Location
from pendopo.sources.loads import HISTORY_LOAD

_INITIAL_STATE = {"saves": 0, "load": HISTORY_LOAD}


@dataclass(frozen=True)
class CheckpointedTable:
    """A table checkpointed with the number of the last load it includes. Single writer only.

    Saves alternate between two directories, and each is committed by writing a marker file last.
    An interrupted save therefore leaves the previous checkpoint in effect.
    """

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        return self._newest() != _INITIAL_STATE

    def next_load(self) -> int:
        return self._newest()["load"] + 1

    def read(self, columns: Columns) -> DataFrame:
        """Read the latest checkpoint, if any. The result is valid until the next save completes."""
        version = self._newest()["saves"]
        return read_folders(
            self.spark, [self._folder(version)] if version else [], columns
        )

    def save(self, df: DataFrame, load_id: int) -> None:
        version = self._newest()["saves"] + 1
        write_parquet(df, self._folder(version))
        self._marker(version).write_text(
            json.dumps({"saves": version, "load": load_id})
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/{'odd' if version % 2 else 'even'}"

    def _marker(self, version: int) -> Location:
        return Location(self.spark, f"{self._folder(version)}/_SAVED")

    def _newest(self) -> dict[str, int]:
        markers = filter(
            None, (self._marker(version).read_text() for version in (0, 1))
        )
        return max(
            map(json.loads, markers),
            key=lambda state: state["saves"],
            default=_INITIAL_STATE,
        )
