"""Parquet and JSON Lines readers and writers. Reads always use an explicit schema."""

import secrets
from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from pendopo.functions.json_text import STRICT_JSON
from pendopo.schemas import Columns, to_ddl
from pendopo.sources.filesystem import Location

# Restarts rely on this marker to detect partial writes, so it is enabled on every write.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_SUCCESS_MARKER = "_SUCCESS"

# A job commits everything in the staging directory for its attempt ID. With a fixed ID, an append
# would also commit task output left behind by an earlier append that was killed.
_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"

# Gzip files aren't splittable, so cap their size.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 250_000,
}

# Compression threshold for text output, and the target uncompressed size of each file.
BULK_BYTES = 32 * 2**20


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the last write to a directory completed successfully."""
    return Location(spark, f"{path}/{_SUCCESS_MARKER}").exists()


def _recursive_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", "true")


def read_parquet(
    spark: SparkSession, path: str | list[str], columns: Columns
) -> DataFrame:
    """Read Parquet files recursively. Columns are resolved by name; undeclared ones are ignored."""
    return _recursive_reader(spark).load(path, "parquet", to_ddl(columns))


def read_folders(
    spark: SparkSession, paths: Iterable[str], columns: Columns
) -> DataFrame:
    """Read Parquet files from zero or more directories."""
    return spark.read.schema(to_ddl(columns)).parquet(*sorted(paths))


def read_partitioned(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read a Hive-partitioned (`column=value`) Parquet dataset, with partition pruning."""
    return spark.read.schema(to_ddl(columns)).parquet(path).select(*columns)


def read_json(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read JSON Lines known to be well-formed. Numbers read as strings keep their formatting."""
    return (
        _recursive_reader(spark)
        .schema(to_ddl(columns))
        .options(**STRICT_JSON)
        .json(path)
    )


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read unparsed text lines into a `line` column."""
    return _recursive_reader(spark).text(path).toDF("line")


def _create_writer(rows: DataFrame, mode: str) -> DataFrameWriter:
    writer = rows.write.mode(mode).options(**_SUCCESS_MARKER_OPTIONS)
    return (
        writer.option(_ATTEMPT_ID_KEY, secrets.randbits(31))
        if mode == "append"
        else writer
    )


def write_json(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    _create_writer(rows, mode).json(path)


def write_lines(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    _create_writer(lines, mode).text(path)


def write_packed_json(rows: DataFrame, path: str) -> None:
    """Write bulk data as gzipped JSON Lines. Readers detect the codec from the file extension."""
    _create_writer(rows, "overwrite").options(**_GZIP_OPTIONS).json(path)


def write_packed_lines(lines: DataFrame, path: str) -> None:
    """Write bulk data as gzipped text lines."""
    _create_writer(lines, "overwrite").options(**_GZIP_OPTIONS).text(path)


def write_lines_by_size(lines: DataFrame, path: str) -> None:
    """Overwrite a directory with text, gzipped if over `BULK_BYTES`. Evaluates `lines` twice."""
    count, size = (
        lines.toDF("line").agg(F.count("*"), F.sum(octet_length("line"))).first()
    )
    if (size or 0) <= BULK_BYTES:
        write_lines(lines, path)
        return
    options = {**_GZIP_OPTIONS, "maxRecordsPerFile": count * BULK_BYTES // size + 1}
    _create_writer(lines, "overwrite").options(**options).text(path)


def write_parquet(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    _create_writer(rows, mode).parquet(path, compression="snappy")


def write_partitioned(
    rows: DataFrame,
    path: str,
    *by: str,
    mode: str = "overwrite",
    keep_others: bool = False,
) -> None:
    """Write Parquet partitioned on `by`; `keep_others` enables dynamic partition overwrite.

    Rebalancing writes a small partition as one file and splits a large one across many tasks.
    """
    writer = _create_writer(rows.hint("rebalance", *by), mode)
    writer.option("partitionOverwriteMode", "dynamic" if keep_others else "static")
    writer.parquet(path, partitionBy=list(by), compression="snappy")


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet directory and return a DataFrame that reads it back."""
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
