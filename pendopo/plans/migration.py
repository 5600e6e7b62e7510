"""Bootstrap a lake from data ingested by a legacy loader.

Historical data becomes load 0 of each dataset. Completed imports are skipped, and interrupted
imports are rerun.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pendopo.concurrency import run_concurrently
from pendopo.functions.json_text import to_single_line
from pendopo.layers.landing import CURSOR_SCHEMA, RAW_SHEETS, advance_cursors
from pendopo.schemas import GUEST_SHEET, INPUT_SCHEMAS, INVITATION_SHEET
from pendopo.sources.files import (
    write_json,
    write_lines,
    write_packed_json,
    write_parquet,
)
from pendopo.sources.inputs import Inputs
from pendopo.sources.lake import Lake
from pendopo.sources.loads import HISTORY_LOAD, LoadFolder


def _import_history_load(
    write: Callable[[DataFrame, str], None], df: DataFrame, folder: LoadFolder
) -> None:
    if not folder.has_finished(HISTORY_LOAD):
        write(df, folder.load_path(HISTORY_LOAD))


def import_weather_history(lake: Lake, inputs: Inputs) -> None:
    """Backfill bronze weather with historical readings."""
    _import_history_load(
        write_parquet, inputs.forecast_rows, lake.loads("bronze_weather")
    )


def import_sheet_rows(lake: Lake, inputs: Inputs, sheet: str) -> None:
    """Backfill a raw sheet dataset with previously ingested rows."""
    _import_history_load(
        write_packed_json, inputs.landed_rows(sheet), lake.loads(RAW_SHEETS[sheet])
    )


def import_sheet_lines(lake: Lake, inputs: Inputs, sheet: str) -> None:
    """Backfill a raw sheet dataset with unparsed JSON lines, including malformed ones."""
    lines_df = inputs.landed_lines.filter(col("sheet") == sheet).select(
        to_single_line("line")
    )
    _import_history_load(write_lines, lines_df, lake.loads(RAW_SHEETS[sheet]))


def import_cursors(lake: Lake, inputs: Inputs, sheet: str) -> None:
    """Import the legacy loader's cursors for a sheet that has no saved progress."""
    progress = lake.progress(RAW_SHEETS[sheet])
    if not progress.exists():
        cursors_df = inputs.sheet_cursors.filter(col("sheet") == sheet)
        progress.save(cursors_df.select(*CURSOR_SCHEMA), HISTORY_LOAD)


def import_sheet_history(lake: Lake, inputs: Inputs, sheet: str) -> None:
    """Import a sheet's historical rows and cursors."""
    steps = [
        partial(step, lake, inputs, sheet)
        for step in (import_sheet_rows, import_cursors)
    ]
    run_concurrently(lake.spark, *steps)


def import_batch(lake: Lake, batch_df: DataFrame, load_id: int) -> None:
    """Idempotently import a batch from a running external loader as a single load.

    The `table` column identifies each row's input table. No load is written for a pipeline with no
    new rows.
    """

    def select_table(table: str) -> DataFrame:
        return batch_df.filter(col("table") == table).select(*INPUT_SCHEMAS[table])

    weather_loads = lake.loads("bronze_weather")
    weather_loads.create()
    if not select_table("forecast_rows").isEmpty():
        weather_loads.append(select_table("forecast_rows"), load_id)
    for sheet, table in (
        (GUEST_SHEET, "guest_rows"),
        (INVITATION_SHEET, "invitation_rows"),
    ):
        raw_loads = lake.loads(RAW_SHEETS[sheet])
        raw_loads.create()
        if not select_table(table).isEmpty():
            write_json(select_table(table), raw_loads.load_path(load_id))
            advance_cursors(lake, sheet, load_id)
