"""Compact the bronze weather table by deduplicating re-ingested readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substring

from pendopo.operators.portions import repartition_by_size
from pendopo.operators.skew import split_crowded
from pendopo.schemas import DATASET_SCHEMAS, FORECAST_FIELDS, RAW_VILLAGE_KEY, TIME
from pendopo.sources.files import read_parquet, write_parquet
from pendopo.sources.filesystem import Location
from pendopo.sources.lake import Lake
from pendopo.sources.loads import HISTORY_LOAD, LoadFolder

_DATASET = "bronze_weather"

ROWS_PER_TASK = 250_000

# Compacted rows extend the bronze schema with two columns, and `ingested_at` holds the latest load
# time. Bronze readers need no changes, and regular loads can be appended alongside compacted ones.
_COMPACTED_SCHEMA = {
    **DATASET_SCHEMAS[_DATASET],
    "first_ingested_at": TIME,
    "copies": "bigint",
}


class CompactionError(RuntimeError):
    """Raised when compaction is aborted. The bronze table is left unchanged."""


def _read(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, _COMPACTED_SCHEMA).withColumns(
        {
            "first_ingested_at": coalesce("first_ingested_at", "ingested_at"),
            "copies": coalesce("copies", lit(1)),
        }
    )


def _count_readings(rows: DataFrame) -> int:
    return rows.agg(F.sum("copies")).first()[0] or 0


def read_compacted(lake: Lake) -> DataFrame:
    """Read bronze weather with each row's first and last ingestion time and number of copies."""
    return _read(lake.spark, lake.path(_DATASET)).select(
        *FORECAST_FIELDS,
        "first_ingested_at",
        col("ingested_at").alias("last_ingested_at"),
        "copies",
    )


def compact_bronze_weather(lake: Lake) -> None:
    """Rewrite bronze weather with one row per distinct reading. Silver output is unaffected.

    The compacted data is staged and validated before it is swapped in. The old folder is backed up
    to `<root>/compactions/<number>/original`. If interrupted, run it again.
    """
    attempts_dir = Location(lake.spark, f"{lake.root}/compactions")
    with lake.sole_writer():
        attempt_path = (
            f"{attempts_dir.path}/{max(map(int, attempts_dir.names()), default=0) + 1}"
        )
        _stage_and_validate(lake, f"{attempt_path}/draft")
        lake.swap(_DATASET, f"{attempt_path}/draft", backup=f"{attempt_path}/original")


def _deduplicate_readings(rows: DataFrame) -> DataFrame:
    """Return one row per distinct reading, keeping task memory independent of file size.

    Rows are repartitioned by village and day before aggregation, which co-locates a document's rows
    so they compress well. Skewed village-days are aggregated separately in size-bounded partitions.
    """

    def deduplicate(partitioned: DataFrame) -> DataFrame:
        readings = partitioned.groupBy("village_day", *FORECAST_FIELDS).agg(
            F.max("ingested_at").alias("ingested_at"),
            F.min("first_ingested_at").alias("first_ingested_at"),
            F.sum("copies").alias("copies"),
        )
        return readings.drop("village_day")

    village_day = F.hash(
        *RAW_VILLAGE_KEY, substring("local_datetime", 1, len("yyyy-MM-dd"))
    )
    non_skewed, skewed = split_crowded(
        rows.withColumn("village_day", village_day), ["village_day"]
    )
    deduplicated = deduplicate(
        non_skewed.repartition(rows.count() // ROWS_PER_TASK + 1, "village_day")
    )
    if skewed is None:
        return deduplicated
    return deduplicated.unionByName(
        deduplicate(repartition_by_size(skewed, *FORECAST_FIELDS))
    )


def _stage_and_validate(lake: Lake, staging_path: str) -> None:
    loads = lake.loads(_DATASET)
    last_load = loads.last_load()
    if last_load is None or lake.version(_DATASET) is None:
        raise CompactionError(
            "bronze weather is empty or has an unfinished load; refresh it first"
        )
    original = _read(lake.spark, lake.path(_DATASET))
    deduplicated = _deduplicate_readings(original)
    # Preserve the load numbers so the next refresh resumes from the next raw load and knows whether
    # it still needs to import the history.
    staged_loads = LoadFolder(lake.spark, staging_path)
    if last_load != HISTORY_LOAD and loads.has_finished(HISTORY_LOAD):
        write_parquet(deduplicated.limit(0), staged_loads.load_path(HISTORY_LOAD))
    write_parquet(deduplicated, staged_loads.load_path(last_load))
    source_count = _count_readings(original)
    staged_count = _count_readings(_read(lake.spark, staging_path))
    if source_count != staged_count:
        raise CompactionError(
            f"{staging_path} accounts for {staged_count} readings instead of {source_count}"
        )
