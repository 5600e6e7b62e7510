"""Helpers for building small tables and comparing results."""

import gzip
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Row, SparkSession

from pendopo.concurrency import run_concurrently
from pendopo.schemas import INPUT_SCHEMAS, Columns, to_ddl

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

parse_datetime = datetime.fromisoformat


def _to_arrow_table(columns: Columns, rows: Iterable[dict | tuple]) -> pa.Table:
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, schema: Columns | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries, filling missing columns with null."""
    if isinstance(schema, str):
        schema = dict(column.split() for column in schema.split(","))
    return spark.createDataFrame(_to_arrow_table(schema, rows), to_ddl(schema))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet, using an empty table for any not provided."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def evaluate_expression(
    spark: SparkSession, expression: Column, texts: Iterable[str | None]
) -> dict:
    """Evaluate an expression over the `text` column and return the results keyed by text."""
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", expression).collect())


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.11g}")
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return rows as a multiset, rounding doubles to ignore differences from summation order."""
    return Counter(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    surplus = list(actual - expected)
    missing = list(expected - actual)
    assert not surplus and not missing, f"surplus {surplus[:5]}\nmissing {missing[:5]}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for every input table."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def run_reference_sql(sql: str, data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def run_query_concurrently(
    spark: SparkSession, query: Callable, *data_dirs: str
) -> list[list[Row]]:
    """Run a query concurrently on each data directory and collect the results."""

    def collect_rows(data_dir: str) -> list[Row]:
        return query(spark, data_dir).collect()

    return run_concurrently(
        spark, *[partial(collect_rows, data_dir) for data_dir in data_dirs]
    )


def group_by_key(pairs: Iterable[tuple]) -> dict[object, list]:
    """Group the values of (key, value) pairs by key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def get_file_mtimes(folder: Path | str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each data file under a directory."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def read_decompressed(path: Path) -> bytes:
    """Read a file, decompressing it if it has a `.gz` suffix."""
    return (
        gzip.decompress(path.read_bytes())
        if path.suffix == ".gz"
        else path.read_bytes()
    )


def compressed_size_ratio(folder: Path | str) -> float:
    """Return the ratio of on-disk size to decompressed size for a directory's data files."""
    files = get_file_mtimes(folder)
    return sum(path.stat().st_size for path in files) / sum(
        len(read_decompressed(path)) for path in files
    )


def executed_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan after adaptive query execution."""
    rows.collect()
    plan = (
        rows._jdf.queryExecution()
        .executedPlan()
        .treeString(False, False, 1000, False, False)
    )
    return plan.split("== Initial Plan ==")[0]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in reversed(original_values.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Interrupted(Exception):
    """Raised to simulate a process crash."""


def interrupt(*_args, **_kwargs):
    raise Interrupted
