"""Jobs that derive a dataset from upstream datasets, recomputing only as needed.

A job is skipped if its dataset was built from the same inputs and parameters; otherwise it
overwrites the dataset. In an incremental run, a job whose inputs have only been appended to
processes just the new loads.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from pendopo.defaults import RUN_TIME, VILLAGE
from pendopo.functions.clock import wall_clock_literal
from pendopo.operators.joins import lookup_join
from pendopo.sources.days import collect_distinct_days, is_on_days
from pendopo.sources.inputs import Inputs
from pendopo.sources.lake import Lake
from pendopo.sources.scratch import materialize, temporary_steps
from pendopo.sources.versions import Version, digest

# Fully rebuild a dataset after this many loads (a day at one per minute) to compact small files.
MAX_INCREMENTS = 1440


@dataclass(frozen=True)
class Run:
    """The parameters of a refresh.

    Only landing jobs need `inputs`. With `import_history`, they also bootstrap an empty pipeline
    from a legacy loader's data. An `incremental` run produces the same rows as a full run, except
    that silver rows keep the audit timestamps of earlier runs on the same date. If `published` is
    set, the previous state of derived datasets is read from it instead of from their own folders.
    """

    lake: Lake
    inputs: Inputs | None = None
    run_time: datetime = RUN_TIME
    village: str = VILLAGE
    import_history: bool = False
    incremental: bool = False
    published: Lake | None = None

    @property
    def earlier(self) -> Lake:
        return self.published or self.lake


@dataclass(frozen=True)
class Derivation:
    """Builds `dataset` by applying `transform` to its dependencies (`needs`) and run `parameters`.

    `dated_by` names a dependency whose audit date appears in the output. If `by_day_of` names a
    timestamp column, incremental runs partition the output by its date so that later runs read only
    the days they need.
    """

    dataset: str
    needs: Sequence[str]
    transform: Callable[..., DataFrame]
    parameters: Sequence[str] = ()
    order_by: Sequence[str] = ()
    dated_by: str | None = None
    by_day_of: str | None = None

    def version(self, run: Run) -> Version:
        """Return the version that the dataset must have to be up to date."""
        audit_date = self.dated_by and run.lake.version(self.dated_by).stamped_on
        return Version(
            digest(self._arguments(run), audit_date, *map(run.lake.version, self.needs))
        )

    def update(self, run: Run) -> None:
        if run.lake.version(self.dataset) != (target := self.version(run)):
            self._rebuild(run, target)

    def _arguments(self, run: Run) -> dict[str, object]:
        return {name: getattr(run, name) for name in self.parameters}

    def _derive(self, run: Run, *input_dfs: DataFrame) -> DataFrame:
        return self.transform(*input_dfs, **self._arguments(run))

    def _rebuild(self, run: Run, version: Version) -> None:
        self._replace(run, self._derive(run, *map(run.lake.read, self.needs)), version)

    def _replace(self, run: Run, df: DataFrame, version: Version) -> None:
        ordered_df = df.orderBy(*self.order_by) if self.order_by else df
        by_day_of = self.by_day_of if run.incremental else None
        run.lake.replace(self.dataset, ordered_df, version, by_day_of)


@dataclass(frozen=True)
class AppendDerivation(Derivation):
    """Builds a dataset within one pipeline by appending the transformed rows of each new load."""

    def version(self, run: Run) -> Version:
        first, *others = map(run.lake.version, self.needs)
        load_offsets = [
            (other.origin, other.next_load - first.next_load) for other in others
        ]
        return Version(
            digest(self._arguments(run), first.origin, load_offsets), first.next_load
        )

    def update(self, run: Run) -> None:
        current = run.earlier.version(self.dataset)
        target = self.version(run)
        if current == target:
            return
        if not (run.incremental and self._has_only_grown(run.lake, current, target)):
            self._rebuild(run, target)
            return
        loads = range(current.next_load, target.next_load)
        with temporary_steps():
            new_dfs = [run.lake.read(dep, loads) for dep in self.needs]
            self._extend(run, replace(current, next_load=target.next_load), *new_dfs)

    def _has_only_grown(
        self, lake: Lake, current: Version | None, target: Version
    ) -> bool:
        """Return whether the dataset can be updated incrementally.

        Dependencies must differ only by appended loads that can still be read separately, with at
        most `MAX_INCREMENTS` loads since the dataset's last full rebuild.
        """
        return (
            current is not None
            and current.origin == target.origin
            and target.next_load - current.whole_up_to <= MAX_INCREMENTS
            and all(
                lake.version(dep).whole_up_to <= current.next_load for dep in self.needs
            )
        )

    def _extend(self, run: Run, version: Version, *new_dfs: DataFrame) -> None:
        self._add(run, self._derive(run, *new_dfs), version)

    def _add(self, run: Run, df: DataFrame, version: Version) -> None:
        first_load = run.earlier.version(self.dataset).next_load
        run.lake.extend(self.dataset, df, first_load, version, self.by_day_of)


@dataclass(frozen=True)
class AuditedDerivation(AppendDerivation):
    """Builds a silver dataset, passing `transform` the run time for its audit columns (`stamps`).

    If only the audit timestamps are stale, they are updated without rerunning the transform. With
    `distinct`, new rows are deduplicated against existing rows before being appended.
    """

    stamps: Sequence[str] = ()
    distinct: bool = False

    def version(self, run: Run) -> Version:
        return replace(
            super().version(run), stamped_at=str(run.run_time.replace(tzinfo=None))
        )

    def update(self, run: Run) -> None:
        super().update(run)
        current = run.lake.version(self.dataset)
        target = self.version(run)
        can_keep_timestamps = (
            run.incremental and current.stamped_on == target.stamped_on
        )
        if current.stamped_at != target.stamped_at and not can_keep_timestamps:
            with temporary_steps():
                df = materialize(run.lake.read(self.dataset).drop(*self.stamps))
                audit_cols = dict.fromkeys(
                    self.stamps, wall_clock_literal(run.run_time)
                )
                self._replace(run, df.withColumns(audit_cols), target)

    def _derive(self, run: Run, *input_dfs: DataFrame) -> DataFrame:
        return self.transform(*input_dfs, run.run_time)

    def _extend(self, run: Run, version: Version, *new_dfs: DataFrame) -> None:
        df = self._derive(run, *new_dfs)
        if self.distinct:
            df, join_keys = materialize(df), df.drop(*self.stamps).columns
            duplicates_df = materialize(
                lookup_join(self._stored_beside(run, df), df, join_keys, "left_semi")
            )
            df = lookup_join(df, duplicates_df, join_keys, "left_anti")
        self._add(run, df, version)

    def _stored_beside(self, run: Run, df: DataFrame) -> DataFrame:
        """Read the existing rows that `df` could duplicate, pruning by day where possible."""
        if not self.by_day_of:
            return run.lake.read(self.dataset)
        return run.lake.read_days(
            self.dataset, self.by_day_of, collect_distinct_days(df, self.by_day_of)
        )


@dataclass(frozen=True)
class DateIncrementalDerivation(AppendDerivation):
    """Builds a fact table whose `date_key` is the date of its first dependency's `time` column.

    When that dependency has new rows, only the affected dates are recomputed. New rows in any other
    dependency trigger a full rebuild.
    """

    time: str = "created_at"

    def _extend(self, run: Run, version: Version, *new_dfs: DataFrame) -> None:
        if not all(df.isEmpty() for df in new_dfs[1:]):
            self._rebuild(run, version)
            return
        affected_days = collect_distinct_days(
            new_dfs[0].dropna(subset=[self.time]), self.time
        )
        source_df = run.lake.read_days(self.needs[0], self.time, affected_days)
        recomputed_df = self._derive(
            run, source_df, *map(run.lake.read, self.needs[1:])
        )
        unchanged_df = run.earlier.read(self.dataset).filter(
            ~is_on_days("date_key", affected_days)
        )
        self._replace(
            run, materialize(unchanged_df.unionByName(recomputed_df)), version
        )
