"""Scratch storage for intermediate results that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from pendopo.sources.files import store
from pendopo.sources.filesystem import Location

# Locations written by `materialize` within the current `temporary_steps` block, if any.
_temporary_locations: ContextVar[list[Location]] = ContextVar("temporary_steps")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pendopo-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder that is deleted when the application exits, and return its path."""
    location = Location(
        spark, f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    location.make_folder()
    location.remove_at_exit()
    return location.path


def resolve_output_folder(spark: SparkSession, folder: str | None) -> str:
    """Return the given output folder, or a new scratch folder if none is given."""
    return folder or create_scratch_folder(spark, "output")


def resolve_output_path(spark: SparkSession, folder: str | None, name: str) -> str:
    return f"{resolve_output_folder(spark, folder)}/{name}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table to compute it once and truncate its lineage."""
    location = Location(
        rows.sparkSession, create_scratch_folder(rows.sparkSession, "step")
    )
    _temporary_locations.get([]).append(location)
    return store(rows, f"{location.path}/rows")


@contextmanager
def temporary_steps() -> Iterator[None]:
    """Delete tables materialized in this block on exit, so that streams don't fill the disk."""
    locations: list[Location] = []
    token = _temporary_locations.set(locations)
    try:
        yield
    finally:
        _temporary_locations.reset(token)
        for location in locations:
            location.remove()


def keeping_only_its_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a multi-step operator to materialize its result and delete intermediate tables."""

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with temporary_steps():
            return caller_context.run(materialize, operator(*args, **kwargs))

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is kept, so lost blocks can be recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
