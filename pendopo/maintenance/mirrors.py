"""Change data capture (CDC) for sheets, including updates and deletes that a row cursor misses."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, struct, when

from pendopo.defaults import RUN_TIME
from pendopo.functions.clock import wall_clock_literal
from pendopo.functions.flags import true_condition_names
from pendopo.functions.text import null_as_empty
from pendopo.layers.current import latest_deliveries
from pendopo.operators.joins import lookup_join
from pendopo.schemas import SHEET_FIELDS, SHEET_ROW_KEY, TIME, string_columns
from pendopo.sources.files import store
from pendopo.sources.loads import LoadFolder
from pendopo.sources.tables import WeeklyTable

_KEY = list(SHEET_ROW_KEY)


def diff_sheet(
    live_rows: DataFrame, mirror: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes relative to the mirror, with the live values.

    Nulls and empty strings compare equal. Workbooks with no live rows are treated as closed rather
    than deleted, and are skipped.
    """
    active_mirror = lookup_join(
        mirror, live_rows.select("book_id").distinct(), ["book_id"], "left_semi"
    )
    joined = live_rows.select(*_KEY, struct(*value_columns).alias("new")).join(
        active_mirror.select(*_KEY, struct(*value_columns).alias("old")), _KEY, "full"
    )
    new, old = col("new"), col("old")
    is_matched = new.isNotNull() & old.isNotNull()
    changed_columns = true_condition_names(
        {
            name: is_matched & (null_as_empty(new[name]) != null_as_empty(old[name]))
            for name in value_columns
        }
    )
    change_type = (
        when(is_matched, "update").when(old.isNull(), "insert").otherwise("delete")
    )
    changes = joined.select(
        *_KEY,
        change_type.alias("change_type"),
        changed_columns.alias("changed_columns"),
        "new.*",
    )
    return changes.filter(
        (col("change_type") != "update") | (size("changed_columns") > 0)
    )


class SheetMirror:
    """A persisted replica of one sheet across all workbooks, with its change log."""

    def __init__(self, spark: SparkSession, folder: str, sheet: str) -> None:
        self._cells = SHEET_FIELDS[sheet]
        schema = {**SHEET_ROW_KEY, **string_columns(self._cells), "landed_at": TIME}
        self._table = WeeklyTable(spark, f"{folder}/rows", schema, _KEY, "landed_at")
        self.change_log = LoadFolder(spark, f"{folder}/changes")

    def exists(self) -> bool:
        return self._table.exists()

    def rebuild(self, landed_rows: DataFrame) -> None:
        """Overwrite the mirror with the latest version of each landed row."""
        self._table.replace(latest_deliveries(landed_rows))

    def sync(self, live_rows: DataFrame, run_time: datetime = RUN_TIME) -> DataFrame:
        """Log, apply and return the live sheet's changes, timestamped with `run_time`.

        The log is written first, so changes left unapplied by an interruption are logged again.
        """
        self._table.recover()
        diff = diff_sheet(live_rows, self._table.read(), self._cells)
        timestamped = diff.withColumn("landed_at", wall_clock_literal(run_time))
        changes = store(
            timestamped, self.change_log.load_path(self.change_log.next_load())
        )
        self._table.merge(changes, _apply_changes)
        return changes

    def read(self) -> DataFrame:
        return self._table.read()


def _apply_changes(mirror: DataFrame, changes: DataFrame) -> DataFrame:
    upserts = changes.filter(col("change_type") != "delete").select(*mirror.columns)
    return mirror.join(changes, _KEY, "left_anti").unionByName(upserts)
