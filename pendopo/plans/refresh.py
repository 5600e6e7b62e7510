"""Refresh a lake by running all or selected jobs in dependency order, one run at a time."""

import logging
from collections.abc import Collection, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from pendopo.concurrency import submit
from pendopo.plans.catalog import refresh_tables
from pendopo.plans.derived import Run
from pendopo.plans.jobs import JOBS, Job
from pendopo.schemas import DATASET_SCHEMAS
from pendopo.sources.lake import Lake, get_layer
from pendopo.sources.lease import Lease

logger = logging.getLogger(__name__)


class IncompleteInputError(RuntimeError):
    """Raised when a job's input dataset is missing or partially written."""


def resolve_required_jobs(
    datasets: Iterable[str], available: Collection[str] = ()
) -> set[str]:
    """Return the jobs for `datasets` and their dependencies, stopping at `available` datasets."""
    required_jobs = set(datasets) - set(available)
    return required_jobs.union(
        *[resolve_required_jobs(JOBS[name].needs, available) for name in required_jobs]
    )


def refresh(run: Run, jobs: Collection[str] | None = None) -> None:
    """Run the named jobs, or all jobs by default. Safe to rerun after an interruption or failure.

    Jobs run concurrently as soon as their inputs are complete. A failed job blocks its downstream
    jobs, and its error is raised after the remaining jobs finish.
    """
    lake = run.lake
    selected_jobs = (
        resolve_required_jobs(DATASET_SCHEMAS, lake.mounted)
        if jobs is None
        else set(jobs)
    )
    if unknown_jobs := selected_jobs - set(JOBS):
        raise ValueError(
            f"no such jobs: {sorted(unknown_jobs)}; choose from {list(JOBS)}"
        )

    with lake.sole_writer() as lease:
        run_jobs(run, selected_jobs, lease)


def run_jobs(run: Run, jobs: Collection[str], held: Lease) -> None:
    """Run jobs like `refresh`, using the caller's lease. No job starts after the lease is lost."""
    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(len(JOBS)) as pool:
        for name, job in JOBS.items():
            if name in jobs:
                upstream = [futures[dep] for dep in job.needs if dep in futures]
                futures[name] = submit(
                    run.lake.spark, pool, _run_after_upstream, upstream, job, run, held
                )
    for future in futures.values():
        future.result()


def _run_after_upstream(
    upstream: Sequence[Future], job: Job, run: Run, held: Lease
) -> None:
    for future in upstream:
        future.result()
    if incomplete_inputs := [dep for dep in job.needs if run.lake.version(dep) is None]:
        raise IncompleteInputError(
            f"{job.dataset} needs {incomplete_inputs}; run those jobs first"
        )
    held.check()
    job.action(run)
    refresh_tables(run.lake, job.dataset)
    logger.info("%s is up to date", job.dataset)


def build(run: Run, *datasets: str) -> Lake:
    """Refresh the given datasets and their upstream dependencies."""
    refresh(run, resolve_required_jobs(datasets, run.lake.mounted))
    return run.lake


def row_counts(lake: Lake, datasets: Iterable[str] = DATASET_SCHEMAS) -> DataFrame:
    """Return the row count of each dataset, as recorded in its Parquet footers."""
    count_dfs = [
        lake.read(dataset).select(
            lit(dataset).alias("dataset"),
            lit(get_layer(dataset)).alias("layer"),
            count("*").alias("row_count"),
        )
        for dataset in datasets
    ]
    if not count_dfs:
        return lake.spark.createDataFrame(
            [], "dataset string, layer string, row_count bigint"
        )
    return reduce(DataFrame.union, count_dfs)
