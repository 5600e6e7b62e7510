"""Deduplicated tables with one row per guest code or invitation code.

A correction is a later sheet row with the same code, and a replay is a redelivery of the same sheet
row. Deduplication keeps the highest `row_no`, then the latest `landed_at`. Merges are idempotent
and order-independent.
"""

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from pendopo.concurrency import run_concurrently
from pendopo.functions.text import is_blank
from pendopo.layers.silver import clean_guests, clean_invitations
from pendopo.schemas import (
    GUESTS_SCHEMA,
    INPUT_SCHEMAS,
    INVITATIONS_SCHEMA,
    SHEET_ROW_KEY,
    TIME,
    Columns,
    exclude_columns,
)
from pendopo.sources.shelves import by_sheet_row, by_workbook
from pendopo.sources.tables import WeeklyTable

_DELIVERY = {**SHEET_ROW_KEY, "landed_at": TIME}
_FIRST_LANDED_SCHEMA = {"first_landed_at": TIME}


def _table_by_workbook(
    spark: SparkSession, path: str, schema: Columns, key: list[str]
) -> WeeklyTable:
    return WeeklyTable(spark, path, schema, key, "landed_at", by_workbook)


class Register(ABC):
    """One row per workbook and code. Rows without a code are quarantined as is in `set_aside`."""

    def __init__(
        self, spark: SparkSession, folder: str, landed: Columns, code: str
    ) -> None:
        self._code = code
        self._key = ["book_id", code]
        self._cells = list(exclude_columns(landed, *_DELIVERY, code))
        self.set_aside = WeeklyTable(
            spark,
            f"{folder}/set_aside",
            landed,
            list(_DELIVERY),
            "landed_at",
            by_sheet_row,
        )

    def merge(self, landed_rows: DataFrame) -> None:
        """Upsert the rows that have a code and quarantine the rest."""
        is_code_blank = is_blank(self._code)
        valid_rows = landed_rows.filter(~is_code_blank).withColumn(
            "first_landed_at", col("landed_at")
        )
        run_concurrently(
            landed_rows.sparkSession,
            partial(self._upsert, valid_rows),
            partial(self.set_aside.append_unseen, landed_rows.filter(is_code_blank)),
        )

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the latest cleaned record for each code."""

    @abstractmethod
    def _upsert(self, records: DataFrame) -> None: ...

    def _winners(self, records: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Return the latest record and the earliest landing time for each code."""
        latest = F.max(struct("row_no", "landed_at", *self._cells)).alias("winner")
        first_landed_at = F.min("first_landed_at").alias("first_landed_at")
        return (
            records.groupBy(*self._key)
            .agg(latest, first_landed_at, *extra_aggs)
            .select("*", "winner.*")
        )


class GuestRegister(Register):
    """The register of guest codes, each with its number of `entries` in the guest book.

    Previously seen sheet rows are tracked to avoid double-counting replays. They are stored in a
    separate table rather than an array per code, since a placeholder code can be heavily skewed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, INPUT_SCHEMAS["guest_rows"], "kode_tamu")
        guest_schema = {
            **_DELIVERY,
            **GUESTS_SCHEMA,
            "entries": "bigint",
            **_FIRST_LANDED_SCHEMA,
        }
        entry_schema = {**_DELIVERY, "kode_tamu": "string"}
        entry_key = [*self._key, "row_no"]
        self._guests = _table_by_workbook(
            spark, f"{folder}/guests", guest_schema, self._key
        )
        self._entries = _table_by_workbook(
            spark, f"{folder}/entries", entry_schema, entry_key
        )

    def read(self) -> DataFrame:
        return self._guests.read().select(
            *self._key, "row_no", *self._cells, "entries", "first_landed_at"
        )

    def _upsert(self, records: DataFrame) -> None:
        guests = clean_guests(records)
        self._entries.append_unseen(
            guests.groupBy(*self._entries.key).agg(
                F.min("landed_at").alias("landed_at")
            )
        )
        entries_by_code = self._entries.matching(guests, self._key).groupBy(*self._key)
        entry_counts = entries_by_code.agg(count("*").alias("entries"))
        self._guests.upsert(
            guests.unionByName(entry_counts, allowMissingColumns=True),
            lambda df: self._winners(df, F.max("entries").alias("entries")),
        )


class InvitationRegister(Register):
    """The register of invitation codes, with audit timestamps that are stable across refreshes."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(
            spark, folder, INPUT_SCHEMAS["invitation_rows"], "kode_undangan"
        )
        schema = {**_DELIVERY, **INVITATIONS_SCHEMA, **_FIRST_LANDED_SCHEMA}
        self._table = _table_by_workbook(
            spark, f"{folder}/invitations", schema, self._key
        )

    def read(self) -> DataFrame:
        """Return the latest invitation for each code.

        `created_at` is when the code first landed, and `updated_at` is when the retained row landed.
        """
        return self._table.read().select(
            *self._key,
            *self._cells,
            col("first_landed_at").alias("created_at"),
            col("landed_at").alias("updated_at"),
        )

    def _upsert(self, records: DataFrame) -> None:
        self._table.upsert(clean_invitations(records), self._winners)
