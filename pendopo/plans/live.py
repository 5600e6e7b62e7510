"""Publish the gold layer every minute, with snapshot isolation for dashboards.

Files that readers may be using are never overwritten. Each version writes its changes to a new
build folder, then commits a manifest listing each dataset's builds and the loads they contain. A
dashboard opens a single manifest and therefore sees a consistent snapshot of all tables.

Each version uses the loads present in the lake while the writer lease is held. Those loads drive
both the staleness check and the build, so files that arrive mid-publish go into the next version.
"""

import json
from collections import deque
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from pendopo.plans.catalog import TABLES
from pendopo.plans.derived import Run
from pendopo.plans.jobs import GOLD, JOBS
from pendopo.plans.migration import import_batch
from pendopo.plans.refresh import run_jobs
from pendopo.schemas import DATASET_SCHEMAS, INPUT_SCHEMAS
from pendopo.sources.files import read_parquet
from pendopo.sources.filesystem import Location
from pendopo.sources.lake import Lake, is_append_only
from pendopo.sources.lease import Lease, lease
from pendopo.sources.versions import Version
from pendopo.streaming.running import (
    for_each_batch,
    read_parquet_stream,
    read_trigger_stream,
)


@dataclass(frozen=True)
class GoldVersion:
    """A snapshot of all gold datasets. `builds` maps each to the versions that wrote its files."""

    spark: SparkSession
    root: str
    number: int
    builds: Mapping[str, list[int]]
    contents: Mapping[str, Version]

    def as_lake(self) -> Lake:
        """Return a read-only lake with its gold datasets pinned to this version."""

        def read_dataset(dataset: str) -> DataFrame:
            lakes = [
                Lake(self.spark, _build_path(self.root, n))
                for n in self.builds[dataset]
            ]
            return read_parquet(
                self.spark,
                [lake.path(dataset) for lake in lakes],
                DATASET_SCHEMAS[dataset],
            )

        datasets = {dataset: read_dataset(dataset) for dataset in self.builds}
        return Lake(
            self.spark, _build_path(self.root, self.number), datasets, self.contents
        )

    def open_session(self) -> SparkSession:
        """Return a new session with each gold table registered as a view of this version."""
        lake = replace(self, spark=self.spark.newSession()).as_lake()
        for name, dataset in TABLES["gold"].items():
            lake.register_view(dataset, name)
        return lake.spark


def _build_path(root: str, number: int) -> str:
    return f"{root}/builds/{number:09d}"


def _manifest_location(spark: SparkSession, root: str, number: int) -> Location:
    return Location(spark, f"{root}/manifests/{number:09d}")


def latest_version(spark: SparkSession, root: str) -> GoldVersion | None:
    """Return the latest published version, or None if there is none.

    Version numbers are contiguous, so an exponential search avoids a directory listing.
    """
    number, step = 0, 1
    while _manifest_location(spark, root, number + step).exists():
        number, step = number + step, 2 * step
    while step := step // 2:
        if _manifest_location(spark, root, number + step).exists():
            number += step
    if not number:
        return None
    manifest = json.loads(_manifest_location(spark, root, number).read_text())
    contents = {
        dataset: Version(**fields) for dataset, fields in manifest["contents"].items()
    }
    return GoldVersion(spark, root, number, manifest["builds"], contents)


class GoldPublisher:
    """Publishes versioned snapshots of the gold layer under `root`.

    `run_factory` returns the run context for each trigger. A run with inputs ingests new data
    first. Layers up to silver are stored in the run's lake. An incremental run appends only new
    dimension rows and recomputes only the affected dates of the daily facts.

    `keep` is the number of previous versions retained so that readers can finish. Builds created by
    this publisher are deleted once no retained version references them; builds from earlier
    processes are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        run_factory: Callable[[], Run],
        keep: int = 60,
    ) -> None:
        self._spark = spark
        self._root = root
        self._next_run = run_factory
        self._kept: deque[GoldVersion] = deque(maxlen=keep + 1)
        self._own_builds: set[int] = set()

    def writers(self) -> list[DataStreamWriter]:
        """Build a stream that publishes on every trigger; `start_queries` skips missed triggers."""
        return [
            for_each_batch(
                read_trigger_stream(self._spark), self._root, lambda *_: self.publish()
            )
        ]

    def following(self, table_paths: Mapping[str, str]) -> list[DataStreamWriter]:
        """Build a stream that publishes when new files arrive in an external loader's tables."""
        streams = [
            read_parquet_stream(self._spark, path, INPUT_SCHEMAS[table]).withColumn(
                "table", lit(table)
            )
            for table, path in table_paths.items()
        ]

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            lake = self._next_run().lake
            with lake.sole_writer():
                import_batch(lake, batch_df, batch_id + 1)
            self.publish()

        combined_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), streams
        )
        return [for_each_batch(combined_df, f"{self._root}/following", process_batch)]

    def publish(self) -> GoldVersion:
        """Update and publish stale gold datasets. Return the existing version if none are stale."""
        with lease(self._spark, f"{self._root}/publisher") as publisher_lease:
            run = self._next_run()
            empty_version = GoldVersion(self._spark, self._root, 0, {}, {})
            previous = latest_version(self._spark, self._root) or empty_version
            runnable_jobs = {
                name for name in JOBS if run.inputs or not is_append_only(name)
            }
            with run.lake.sole_writer() as writer_lease:
                run_jobs(run, runnable_jobs.difference(GOLD), writer_lease)
                stale = [
                    name
                    for name in GOLD
                    if previous.contents.get(name) != JOBS[name].version(run)
                ]
                if not stale:
                    return previous
                version = self._build(run, previous, stale, writer_lease)

            contents = {
                dataset: asdict(content)
                for dataset, content in version.contents.items()
            }
            manifest = json.dumps({"builds": version.builds, "contents": contents})
            publisher_lease.check()
            _manifest_location(self._spark, self._root, version.number).write_text(
                manifest
            )
            self._kept.append(version)
            self._remove_unused_builds()
        return version

    def _build(
        self,
        run: Run,
        previous: GoldVersion,
        datasets: Collection[str],
        writer_lease: Lease,
    ) -> GoldVersion:
        """Build the next version, fully overwriting any output left by a failed attempt."""
        number = previous.number + 1
        build_dir = Location(self._spark, _build_path(self._root, number))
        if build_dir.exists():
            run = replace(run, incremental=False)
        else:
            self._own_builds.add(number)
        lake = replace(run.lake, other_roots=dict.fromkeys(datasets, build_dir.path))
        run_jobs(
            replace(run, lake=lake, published=previous.as_lake()),
            datasets,
            writer_lease,
        )

        builds = dict(previous.builds)
        contents = dict(previous.contents)
        for dataset in datasets:
            contents[dataset] = dataset_version = lake.version(dataset)
            is_full_build = dataset_version.whole_up_to == dataset_version.next_load
            builds[dataset] = [number] if is_full_build else [*builds[dataset], number]
        return GoldVersion(self._spark, self._root, number, builds, contents)

    def _remove_unused_builds(self) -> None:
        referenced = {
            n
            for version in self._kept
            for builds in version.builds.values()
            for n in builds
        }
        for number in self._own_builds - referenced:
            Location(self._spark, _build_path(self._root, number)).remove()
        self._own_builds &= referenced
