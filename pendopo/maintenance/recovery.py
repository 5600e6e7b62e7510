"""Crash recovery for the sheet loader, using the raw folders as the source of truth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, zeroifnull

from pendopo.layers import landing
from pendopo.layers.landing import CURSOR_SCHEMA, RAW_SHEETS
from pendopo.schemas import SHEET_ROW_KEY
from pendopo.sources.files import read_json
from pendopo.sources.lake import Lake
from pendopo.sources.scratch import materialize

RECOVERY_METRICS = (
    "old_last_row",
    "last_row",
    "recovered_rows",
    "new_rows",
    "missing_rows",
)


def recover_sheet(lake: Lake, sheet: str, live_rows: DataFrame) -> DataFrame:
    """Ingest live rows missing from raw, regardless of cursor position, and reconcile the cursors.

    Each cursor is reset to the highest landed row, so it may move backwards. Returns, per workbook,
    the old and new cursors, the number of rows ingested up to the old cursor (`recovered_rows`) and
    beyond it (`new_rows`), and the number still missing up to the new cursor. The caller must hold
    the lake's lease. Rerun after an interruption.
    """
    raw_loads = lake.loads(RAW_SHEETS[sheet])
    checkpoint = lake.progress(RAW_SHEETS[sheet])
    load_id = landing.next_load(lake, RAW_SHEETS[sheet])
    row_key = list(SHEET_ROW_KEY)
    existing_keys = materialize(
        raw_loads.read(SHEET_ROW_KEY, before=load_id, reader=read_json).distinct()
    )
    pending_rows = materialize(live_rows.join(existing_keys, row_key, "left_anti"))

    row_no = col("row_no")
    old_last_row = col("old_last_row")
    is_new = col("is_new")
    old_cursors = landing.load_cursors(lake, sheet).toDF("book_id", "old_last_row")
    pending_keys = pending_rows.select(*row_key, lit(True).alias("is_new"))
    pending_with_cursors = pending_keys.join(old_cursors, "book_id", "left")
    combined = pending_with_cursors.unionByName(existing_keys, allowMissingColumns=True)
    combined = combined.unionByName(old_cursors, allowMissingColumns=True)
    last_row = zeroifnull(F.max(row_no))
    report = materialize(
        combined.groupBy("book_id").agg(
            zeroifnull(F.max(old_last_row)).alias("old_last_row"),
            last_row.alias("last_row"),
            count_if(is_new & (row_no <= zeroifnull(old_last_row))).alias(
                "recovered_rows"
            ),
            count_if(is_new & (row_no > zeroifnull(old_last_row))).alias("new_rows"),
            (greatest(last_row, lit(0)) - count_if(row_no > 0)).alias("missing_rows"),
        )
    )

    if landing.append_sheet_rows(lake, sheet, pending_rows, load_id):
        checkpoint.save(report.select(*CURSOR_SCHEMA), load_id)
    elif not report.select(*CURSOR_SCHEMA).exceptAll(old_cursors).isEmpty():
        checkpoint.save(report.select(*CURSOR_SCHEMA), load_id - 1)
    final_report = report.drop("last_row").join(
        landing.load_cursors(lake, sheet), "book_id"
    )
    return materialize(
        final_report.select("book_id", lit(sheet).alias("sheet"), *RECOVERY_METRICS)
    )
