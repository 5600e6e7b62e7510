"""Directory layout and dataset access for the data lake."""

import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from pendopo.schemas import DATASET_SCHEMAS
from pendopo.sources.days import is_on_days, read_days, sort_partitions_by_day
from pendopo.sources.files import (
    read_lines,
    read_parquet,
    write_lines,
    write_packed_lines,
    write_parquet,
)
from pendopo.sources.filesystem import Location
from pendopo.sources.lease import Lease, lease
from pendopo.sources.loads import HISTORY_LOAD, LoadFolder
from pendopo.sources.progress import CheckpointedTable
from pendopo.sources.versions import Version

_VERSION_MARKER = "_VERSION"


def get_layer(dataset: str) -> str:
    return dataset.partition("_")[0]


def is_append_only(dataset: str) -> bool:
    return get_layer(dataset) == "raw" or dataset == "bronze_weather"


def _prepare_for_write(
    dataset: str, rows: DataFrame, by_day_of: str | None
) -> DataFrame:
    projected_df = rows.select(*DATASET_SCHEMAS[dataset])
    return (
        sort_partitions_by_day(projected_df, by_day_of) if by_day_of else projected_df
    )


@dataclass(frozen=True)
class Lake:
    """Datasets stored under one root, e.g. `silver_guests` at `<root>/silver/guests`.

    `mounted` datasets are external. They are read in place, never built or written, and always
    treated as changed unless `mounted_versions` pins a version. Datasets in `other_roots` are
    built as usual, but under a different root.
    """

    spark: SparkSession
    root: str
    mounted: Mapping[str, DataFrame] = field(default_factory=dict)
    mounted_versions: Mapping[str, Version] = field(default_factory=dict)
    other_roots: Mapping[str, str] = field(default_factory=dict)

    @contextmanager
    def sole_writer(self) -> Iterator[Lease]:
        """Acquire the exclusive write lease, or raise `LeaseHeldError` if it is already held."""
        with lease(self.spark, f"{self.root}/leases") as write_lease:
            self._complete_swap()
            self._complete_rewrite()
            yield write_lease

    def path(self, dataset: str) -> str:
        return (
            f"{self.other_roots.get(dataset, self.root)}/{dataset.replace('_', '/', 1)}"
        )

    def loads(self, dataset: str) -> LoadFolder:
        """Return the `LoadFolder` of an append-only dataset."""
        return LoadFolder(self.spark, self.path(dataset))

    def receipts(self, raw_dataset: str) -> LoadFolder:
        """Return the audit log of what each load of a raw dataset accepted and rejected."""
        return LoadFolder(self.spark, f"{self.root}/receipts/{raw_dataset}")

    def progress(self, raw_dataset: str) -> CheckpointedTable:
        """Return a raw dataset's ingestion checkpoint. A load is committed once checkpointed."""
        return CheckpointedTable(self.spark, f"{self.root}/progress/{raw_dataset}")

    def read(self, dataset: str, loads: Iterable[int] | None = None) -> DataFrame:
        """Read a dataset, optionally only the given loads. Raw datasets return unparsed lines."""
        if dataset in self.mounted:
            return self.mounted[dataset].select(*DATASET_SCHEMAS[dataset])
        folder = self.loads(dataset)
        paths = [self.path(dataset)]
        if loads is not None:
            paths = [
                folder.load_path(load) for load in loads if folder.has_finished(load)
            ]
        if get_layer(dataset) == "raw":
            return read_lines(self.spark, paths)
        return read_parquet(self.spark, paths, DATASET_SCHEMAS[dataset])

    def read_days(self, dataset: str, time: str, days: list[int]) -> DataFrame:
        """Read the given days, with data skipping for files written with `by_day_of=time`."""
        if dataset in self.mounted:
            return self.read(dataset).filter(is_on_days(time, days))
        return read_days(
            self.spark, self.path(dataset), DATASET_SCHEMAS[dataset], time, days
        )

    def register_view(self, dataset: str, name: str | None = None) -> str:
        """Register a temp view over a dataset's current files and return its name.

        The default name ends in a hash of the root to avoid collisions between lakes.
        """
        name = (
            name or f"{dataset}_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        self.read(dataset).createOrReplaceTempView(name)
        return name

    def replace(
        self,
        dataset: str,
        rows: DataFrame,
        version: Version,
        by_day_of: str | None = None,
    ) -> None:
        """Overwrite a dataset, then mark it as complete at the given version."""
        write_parquet(_prepare_for_write(dataset, rows, by_day_of), self.path(dataset))
        self._mark(dataset, replace(version, whole_up_to=version.next_load).as_text())

    def extend(
        self,
        dataset: str,
        rows: DataFrame,
        first_load: int,
        version: Version,
        by_day_of: str | None = None,
    ) -> None:
        """Append rows from one or more loads, in a subdirectory named after `first_load`.

        The version marker is cleared during the write, so an interruption forces a full rebuild.
        """
        self._mark(dataset, "")
        load_path = self.loads(dataset).load_path(first_load)
        write_parquet(_prepare_for_write(dataset, rows, by_day_of), load_path)
        self._mark(dataset, version.as_text())

    def swap(self, dataset: str, staging_path: str, backup: str) -> None:
        """Move a dataset's directory to `backup` and replace it with `staging_path`.

        The swap is journaled first. If it is interrupted between the two moves, the next writer
        completes it before doing anything else, instead of treating the dataset as empty.
        """
        self._swap_note.write_text(json.dumps([staging_path, self.path(dataset)]))
        Location(self.spark, self.path(dataset)).move_to(Location(self.spark, backup))
        self._complete_swap()

    def rewrite_load(self, raw_dataset: str, load: int, lines: DataFrame) -> None:
        """Overwrite a raw load with `lines`, leaving no backup or staged copy behind.

        The lines are staged and the rewrite is journaled first, so `lines` may read from the load
        being replaced. If the rewrite is interrupted after that, the next writer completes it.
        """
        write_packed_lines(lines, self._rewrite_draft)
        self._rewrite_note.write_text(json.dumps([raw_dataset, load]))
        self._complete_rewrite()

    def version(self, dataset: str) -> Version | None:
        """Return the dataset's version, or None if it is missing or partially written.

        The version changes whenever the data may have changed.
        """
        if dataset in self.mounted:
            return self.mounted_versions.get(dataset) or Version(uuid.uuid4().hex)
        folder = Location(self.spark, self.path(dataset))
        marker_text = (folder / _VERSION_MARKER).read_text()
        if not is_append_only(dataset):
            return Version.parse(marker_text)
        loads = self.loads(dataset)
        commit_tracker = (
            self.progress(dataset) if get_layer(dataset) == "raw" else loads
        )
        next_load = commit_tracker.next_load()
        has_history = loads.has_finished(HISTORY_LOAD)
        is_partial = loads.has_begun(next_load) or (
            loads.has_begun(HISTORY_LOAD) and not has_history
        )
        if is_partial or not folder.exists():
            return None
        return Version(f"history: {has_history}, rewrite: {marker_text}", next_load)

    @property
    def _swap_note(self) -> Location:
        return Location(self.spark, f"{self.root}/_SWAP")

    def _complete_swap(self) -> None:
        if journal_entry := self._swap_note.read_text():
            staging, target = (
                Location(self.spark, path) for path in json.loads(journal_entry)
            )
            if not target.exists():
                staging.move_to(target)
            self._swap_note.write_text("")

    @property
    def _rewrite_note(self) -> Location:
        return Location(self.spark, f"{self.root}/_REWRITE")

    @property
    def _rewrite_draft(self) -> str:
        return f"{self.root}/drafts/lines"

    def _complete_rewrite(self) -> None:
        if journal_entry := self._rewrite_note.read_text():
            dataset, load = json.loads(journal_entry)
            lines = read_lines(self.spark, self._rewrite_draft)
            write = write_packed_lines if load == HISTORY_LOAD else write_lines
            write(lines, self.loads(dataset).load_path(load))
            self._mark(dataset, uuid.uuid4().hex)
            self._rewrite_note.write_text("")
            write_lines(
                self.spark.range(0).selectExpr("string(id)"), self._rewrite_draft
            )

    def _mark(self, dataset: str, version: str) -> None:
        Location(self.spark, f"{self.path(dataset)}/{_VERSION_MARKER}").write_text(
            version
        )
