"""Entry points for running maintenance jobs on a folder of input tables.

Each job stores its table in `folder`. The first call initialises it from the landed history, and
every call applies the changes. Without a folder, the table is kept in scratch space until the
application ends.
"""

from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pendopo.concurrency import run_concurrently
from pendopo.defaults import EXPIRE_BEFORE, RUN_TIME
from pendopo.layers.bronze import extract_response_readings
from pendopo.maintenance import backfill, compaction, expiry, recovery
from pendopo.maintenance.forecasts import ForecastTable, revision_history
from pendopo.maintenance.mirrors import SheetMirror
from pendopo.maintenance.registers import GuestRegister, InvitationRegister, Register
from pendopo.maintenance.villages import VillageDimension
from pendopo.operators.slicing import split_by_time
from pendopo.plans.derived import Run
from pendopo.plans.migration import (
    import_sheet_history,
    import_sheet_rows,
    import_weather_history,
)
from pendopo.plans.refresh import run_jobs
from pendopo.schemas import SHEET_FIELDS
from pendopo.sources.files import is_complete, store
from pendopo.sources.inputs import Inputs
from pendopo.sources.lake import Lake
from pendopo.sources.scratch import resolve_output_folder, resolve_output_path


def latest_forecasts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the latest forecast for each village and time slot."""
    table = ForecastTable(spark, resolve_output_path(spark, folder, "forecasts"))
    table.rebuild(Inputs(spark, data_dir).forecast_rows)
    return table.read()


def forecast_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the fetched documents and return the current forecasts with their merge outcomes."""
    inputs = Inputs(spark, data_dir)
    table = ForecastTable(spark, resolve_output_path(spark, folder, "forecasts"))
    if not table.exists():
        table.rebuild(inputs.forecast_rows)
    load_id = table.merge(extract_response_readings(inputs.forecast_docs))
    return table.read_with_outcome(load_id)


def forecast_revision_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each slot's forecast versions with their validity intervals."""
    history = revision_history(Inputs(spark, data_dir).forecast_rows)
    return store(history, resolve_output_path(spark, folder, "forecast_history"))


def village_dimension_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the fetched documents into the village dimension, building it from history if needed."""
    inputs = Inputs(spark, data_dir)
    dimension = VillageDimension(spark, resolve_output_path(spark, folder, "villages"))
    if not dimension.exists():
        dimension.rebuild(inputs.forecast_rows)
    dimension.merge(extract_response_readings(inputs.forecast_docs))
    return dimension.read()


def _merge_in_loads(register: Register, rows: DataFrame, loads: int) -> DataFrame:
    for batch in split_by_time(rows, "landed_at", loads):
        register.merge(batch)
    return register.read()


def guest_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert the landed rows in batches and return one row per guest code."""
    register = GuestRegister(
        spark, resolve_output_path(spark, folder, "guest_register")
    )
    return _merge_in_loads(register, Inputs(spark, data_dir).guest_rows, loads)


def invitation_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert the landed rows in batches and return one row per invitation code."""
    register = InvitationRegister(
        spark, resolve_output_path(spark, folder, "invitation_register")
    )
    return _merge_in_loads(register, Inputs(spark, data_dir).invitation_rows, loads)


def sheet_change_sync(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Sync the mirrors with the live sheets and return the inserts, updates and deletes."""
    inputs = Inputs(spark, data_dir)
    mirrors_path = resolve_output_path(spark, folder, "mirrors")

    def sync_sheet(sheet: str) -> DataFrame:
        mirror = SheetMirror(spark, f"{mirrors_path}/{sheet}", sheet)
        if not mirror.exists():
            mirror.rebuild(inputs.landed_rows(sheet))
        return mirror.sync(inputs.live_sheet(sheet), run_time).select(
            "book_id",
            lit(sheet).alias("sheet"),
            "row_no",
            "change_type",
            "changed_columns",
        )

    change_logs = run_concurrently(
        spark, *[partial(sync_sheet, sheet) for sheet in SHEET_FIELDS]
    )
    return reduce(DataFrame.union, change_logs)


def bronze_weather_compaction(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compact bronze weather and return the distinct readings with their loads and copy counts."""
    lake = Lake(spark, resolve_output_folder(spark, folder))
    with lake.sole_writer():
        import_weather_history(lake, Inputs(spark, data_dir))
    compaction.compact_bronze_weather(lake)
    return compaction.read_compacted(lake)


def late_rows_backfill(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Backfill the dates that have late-arriving rows and return the finance fact table."""
    guest_rows = Inputs(spark, data_dir).guest_rows
    path = resolve_output_path(spark, folder, "finance")
    if not is_complete(spark, path):
        backfill.write_daily_close(guest_rows, path)
    backfill.backfill_late_rows(guest_rows, path)
    return backfill.read_finance(spark, path)


def guest_data_expiry(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    before: date = EXPIRE_BEFORE,
) -> DataFrame:
    """Erase expired PII from all layers and return row counts for the remaining PII."""
    inputs = Inputs(spark, data_dir)
    context = Run(Lake(spark, resolve_output_folder(spark, folder)))
    import_tasks = [
        partial(import_sheet_rows, context.lake, inputs, sheet)
        for sheet in SHEET_FIELDS
    ]
    with context.lake.sole_writer() as lease:
        run_concurrently(spark, *import_tasks)
        run_jobs(context, expiry.PII_JOBS, lease)
    expiry.erase_expired_pii(context, inputs.receptions, before)
    return expiry.count_stored_pii(context.lake)


def sheet_cursor_recovery(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest sheet rows missing due to lost loads, and reset each cursor to the highest landed row.

    Legacy loader cursors with an unknown sheet name are reported, but nothing is ingested for them.
    """
    inputs = Inputs(spark, data_dir)
    lake = Lake(spark, resolve_output_folder(spark, folder))

    def import_and_recover(sheet: str) -> DataFrame:
        import_sheet_history(lake, inputs, sheet)
        return recovery.recover_sheet(lake, sheet, inputs.live_sheet(sheet))

    with lake.sole_writer():
        reports = run_concurrently(
            spark, *[partial(import_and_recover, sheet) for sheet in SHEET_FIELDS]
        )
    unmatched_cursors = inputs.sheet_cursors.filter(~col("sheet").isin(*SHEET_FIELDS))
    return (
        reduce(DataFrame.union, reports)
        .unionByName(
            unmatched_cursors.withColumnRenamed("last_row", "old_last_row"),
            allowMissingColumns=True,
        )
        .fillna(0)
    )
