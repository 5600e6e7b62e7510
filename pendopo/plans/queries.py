"""Entry points that run the lake's jobs on a folder of input tables.

Each function builds its dependencies in the lake at `folder` and returns rows read back from the
output files. If no folder is given, the lake uses scratch storage until the application exits.
"""

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from pendopo.concurrency import run_concurrently
from pendopo.defaults import RUN_TIME, VILLAGE
from pendopo.layers import analyst, landing
from pendopo.plans import chains, migration
from pendopo.plans.catalog import TABLES, declare_schema, describe_tables
from pendopo.plans.derived import Run
from pendopo.plans.jobs import GOLD
from pendopo.plans.live import GoldPublisher, latest_version
from pendopo.plans.refresh import build, resolve_required_jobs, refresh, row_counts
from pendopo.schemas import (
    DATASET_SCHEMAS,
    GUEST_FIELDS,
    GUEST_SHEET,
    INVITATION_SHEET,
    SHEET_FIELDS,
)
from pendopo.sources.inputs import BRONZE_TABLES, Inputs
from pendopo.sources.lake import Lake
from pendopo.sources.scratch import resolve_output_folder, create_scratch_folder
from pendopo.streaming.replay import Replay, replay
from pendopo.streaming.running import run_available


def _create_lake(spark: SparkSession, folder: str | None) -> Lake:
    return Lake(spark, resolve_output_folder(spark, folder))


def _build_from_history(
    spark: SparkSession,
    data_dir: str,
    folder: str | None,
    datasets: Iterable[str],
    **parameters
) -> Lake:
    """Build datasets using the landed history, read in place, as the bronze layer."""
    inputs = Inputs(spark, data_dir)
    required_jobs = resolve_required_jobs(datasets)
    bronze_dfs = {
        name: inputs.read(table)
        for name, table in BRONZE_TABLES.items()
        if name in required_jobs
    }
    return build(
        Run(
            Lake(spark, resolve_output_folder(spark, folder), bronze_dfs), **parameters
        ),
        *datasets,
    )


def _build_and_read_dataset(
    spark: SparkSession, data_dir: str, folder: str | None, dataset: str, **parameters
) -> DataFrame:
    return _build_from_history(spark, data_dir, folder, [dataset], **parameters).read(
        dataset
    )


def _build_bronze_sheet(
    lake: Lake, inputs: Inputs, sheet: str, dataset: str
) -> DataFrame:
    with lake.sole_writer():
        migration.import_sheet_lines(lake, inputs, sheet)
    refresh(Run(lake), [dataset])
    return lake.read(dataset)


def land_forecast_documents(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Land the responses that are valid JSON documents and return a report on all responses."""
    lake = _create_lake(spark, folder)
    with lake.sole_writer():
        return landing.land_responses(lake, Inputs(spark, data_dir).forecast_docs)


def ingest_sheets_incremental(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest and return the guest and invitation rows after the saved cursors."""
    inputs = Inputs(spark, data_dir)
    lake = _create_lake(spark, folder)

    def ingest_sheet(sheet: str) -> DataFrame:
        migration.import_cursors(lake, inputs, sheet)
        landed_df = landing.land_sheet(lake, sheet, inputs.live_sheet(sheet))
        return landed_df.withColumn("sheet", lit(sheet))

    with lake.sole_writer():
        guests_df, invitations_df = run_concurrently(
            spark,
            partial(ingest_sheet, GUEST_SHEET),
            partial(ingest_sheet, INVITATION_SHEET),
        )
    combined_df = guests_df.unionByName(invitations_df, allowMissingColumns=True)
    return combined_df.select(
        "book_id", "sheet", "row_no", *GUEST_FIELDS, "jenis_kelamin"
    )


def bronze_weather(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Append readings from new documents to bronze as strings and return the appended rows."""
    lake = _create_lake(spark, folder)
    loads = lake.loads("bronze_weather")
    first_new_load = loads.next_load()
    build(Run(lake, Inputs(spark, data_dir), run_time), "bronze_weather")
    return loads.read_since(first_new_load, DATASET_SCHEMAS["bronze_weather"])


def bronze_guests(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the seven known fields parsed from each raw guest-book line."""
    lake = _create_lake(spark, folder)
    inputs = Inputs(spark, data_dir)
    return _build_bronze_sheet(lake, inputs, GUEST_SHEET, "bronze_guests")


def bronze_invitations(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the four known fields parsed from each raw invitation line."""
    lake = _create_lake(spark, folder)
    inputs = Inputs(spark, data_dir)
    return _build_bronze_sheet(lake, inputs, INVITATION_SHEET, "bronze_invitations")


def silver_weather(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Return deduplicated, typed weather readings with surrogate keys."""
    return _build_and_read_dataset(
        spark, data_dir, folder, "silver_weather", run_time=run_time
    )


def silver_locations(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Return deduplicated, cleaned locations with surrogate keys."""
    return _build_and_read_dataset(
        spark, data_dir, folder, "silver_locations", run_time=run_time
    )


def silver_guests(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Return cleaned, typed guest records."""
    return _build_and_read_dataset(
        spark, data_dir, folder, "silver_guests", run_time=run_time
    )


def silver_invitations(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Return cleaned invitations with the run time as their audit timestamp."""
    return _build_and_read_dataset(
        spark, data_dir, folder, "silver_invitations", run_time=run_time
    )


def gold_dim_weather(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the silver weather readings without audit timestamps."""
    return _build_and_read_dataset(spark, data_dir, folder, "gold_dim_weather")


def gold_dim_locations(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the silver locations without audit timestamps."""
    return _build_and_read_dataset(spark, data_dir, folder, "gold_dim_locations")


def gold_dim_guests(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the silver guests without the arrival time and audit timestamp."""
    return _build_and_read_dataset(spark, data_dir, folder, "gold_dim_guests")


def gold_dim_invitations(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the silver invitations without audit timestamps."""
    return _build_and_read_dataset(spark, data_dir, folder, "gold_dim_invitations")


def gold_attendance(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Return daily counts of invited, arrived, not yet arrived and uninvited guests."""
    return _build_and_read_dataset(
        spark, data_dir, folder, "gold_attendance", run_time=run_time
    )


def gold_hourly_arrivals(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return guest arrival counts by date and hour."""
    return _build_and_read_dataset(spark, data_dir, folder, "gold_hourly_arrivals")


def gold_gift_finance(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return daily gift envelope counts and amounts, by family side and overall."""
    return _build_and_read_dataset(spark, data_dir, folder, "gold_gift_finance")


def gold_daily_weather(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    village: str = VILLAGE,
) -> DataFrame:
    """Return the daily temperature range, means and dominant condition for the village's IDs."""
    return _build_and_read_dataset(
        spark, data_dir, folder, "gold_daily_weather", village=village
    )


def weather_end_to_end(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    village: str = VILLAGE,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Process new responses through raw, bronze and silver; return the daily weather fact."""
    inputs = Inputs(spark, data_dir)
    return chains.refresh_weather(
        inputs, resolve_output_folder(spark, folder), village, run_time
    )


def reception_end_to_end(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Process new sheet rows through raw, bronze and silver; return the three facts combined."""
    inputs = Inputs(spark, data_dir)
    return chains.refresh_receptions(
        inputs, resolve_output_folder(spark, folder), run_time
    )


def refresh_all_layers(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    village: str = VILLAGE,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run all weather and reception jobs and return the row count of each dataset."""
    inputs = Inputs(spark, data_dir)
    return chains.refresh_all(
        inputs, resolve_output_folder(spark, folder), village, run_time
    )


def catalog_bronze_tables(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Register raw sheets and readings in the `bronze` schema and query the tables' row counts.

    The guest table is dropped and recreated first; its counts show that the data files are kept.
    """
    inputs = Inputs(spark, data_dir)
    lake = _create_lake(spark, folder)
    with lake.sole_writer():
        run_concurrently(
            spark,
            partial(migration.import_weather_history, lake, inputs),
            *[
                partial(migration.import_sheet_rows, lake, inputs, sheet)
                for sheet in SHEET_FIELDS
            ],
        )
    tables = declare_schema(lake, "bronze")
    tables[0].drop(spark)
    tables[0].declare(spark)
    return describe_tables(spark, tables).drop("total")


def catalog_silver_tables(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build and register the `silver` tables, then query their row counts."""
    lake = _build_from_history(spark, data_dir, folder, TABLES["silver"].values())
    return describe_tables(spark, declare_schema(lake, "silver")).drop("total")


def catalog_gold_tables(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build and register the `gold` tables, then query their row counts and totals."""
    lake = _build_from_history(spark, data_dir, folder, GOLD)
    return describe_tables(spark, declare_schema(lake, "gold"))


def sql_daily_weather(
    spark: SparkSession, data_dir: str, name_part: str = VILLAGE
) -> DataFrame:
    """Return analyst daily weather from distinct daily values, matching villages by substring."""
    lake = _build_from_history(
        spark, data_dir, None, ["silver_weather", "silver_locations"]
    )
    weather_df = lake.read("silver_weather")
    locations_df = lake.read("silver_locations")
    return analyst.daily_weather(weather_df, locations_df, name_part)


def sql_arrival_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return guest arrival dates with their date parts."""
    return analyst.arrival_dates(silver_guests(spark, data_dir))


def sql_clean_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return guests with names and addresses capitalised at every word boundary."""
    return analyst.clean_guests(Inputs(spark, data_dir).guest_rows)


def sql_clean_invitations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invitations with names and addresses capitalised at every word boundary."""
    return analyst.clean_invitations(Inputs(spark, data_dir).invitation_rows)


def live_refresh_consistent_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold after each bronze micro-batch and summarise the version a dashboard would read.

    Guest rows arrive in two micro-batches, so the second version only adds the later guest rows.
    """
    inputs = Inputs(spark, data_dir)
    root = create_scratch_folder(spark, "live")
    feeds = {
        "forecast_rows": Replay(inputs.forecast_rows, "ingested_at", batches=1),
        "invitation_rows": Replay(inputs.invitation_rows, "landed_at", batches=1),
        "guest_rows": Replay(inputs.guest_rows, "landed_at", batches=2),
    }
    inboxes = {table: feed.inbox for table, feed in feeds.items()}
    publisher = GoldPublisher(
        spark, root, lambda: Run(Lake(spark, root), incremental=True)
    )
    replay(list(feeds.values()), partial(run_available, publisher.following(inboxes)))

    version = latest_version(spark, root)
    latest_builds = [
        item
        for dataset, builds in version.builds.items()
        for item in (dataset, builds[-1])
    ]
    build_version_map = create_map(*map(lit, latest_builds))
    return row_counts(version.as_lake(), GOLD).select(
        lit(version.number).alias("version"),
        "dataset",
        build_version_map[col("dataset")].alias("built_in_version"),
        "row_count",
    )
