"""Streaming jobs for the reception pipeline. The loader is at-least-once, so rows may repeat."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    explode,
    hour,
    lit,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from pendopo.concurrency import run_concurrently
from pendopo.functions.clock import hour_start
from pendopo.functions.parsing import parse_sheet_time
from pendopo.functions.text import blank_as_null
from pendopo.layers.bronze import sheet_records
from pendopo.layers.current import with_arrival_time
from pendopo.layers.gold import gift_finance
from pendopo.layers.silver import clean_guests
from pendopo.operators.joins import lookup_join
from pendopo.operators.ranking import greatest_per_key, top_per_group
from pendopo.operators.timeline import merge_spans
from pendopo.schemas import (
    DATASET_SCHEMAS,
    GIFT_FINANCE_SCHEMA,
    GUEST_SHEET,
    GUESTS_SCHEMA,
    SHEET_ROW_KEY,
    TIME,
    bigint_columns,
)
from pendopo.sources.loads import LoadFolder
from pendopo.sources.shelves import by_sheet_row, by_workbook
from pendopo.streaming.job import MergingJob, StreamingJob
from pendopo.streaming.running import for_each_batch, read_parquet_stream, to_parquet
from pendopo.streaming.state import BATCH_ID, record_and_filter_new_rows

GRACE_PERIOD = timedelta(hours=2)
WAVE_GAP = timedelta(minutes=10)

_ROW_KEY = list(SHEET_ROW_KEY)


class SilverGuests(MergingJob):
    """Cleans guest-book rows and upserts the latest record for each sheet row."""

    RESULT = "guests"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = {**SHEET_ROW_KEY, **GUESTS_SCHEMA, "updated_at": TIME}
        self._guests = self._table(
            self.RESULT, schema, _ROW_KEY, "updated_at", by_sheet_row
        )

    def prepare(self, guests_df: DataFrame) -> DataFrame:
        return clean_guests(guests_df).withColumnRenamed("landed_at", "updated_at")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._guests.upsert(
            batch_df, partial(greatest_per_key, keys=_ROW_KEY, by=["updated_at"])
        )

    def read(self) -> DataFrame:
        return self._guests.read()


class GiftFinance(StreamingJob):
    """Streams raw guest lines through bronze and silver into the finance fact table.

    Runs three chained exactly-once queries. The last keeps a running total per date in Spark's
    state store, so state is bounded by the number of dates, and writes only the dates that changed.
    """

    RESULT = "finance"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._fact = self._table(
            self.RESULT, GIFT_FINANCE_SCHEMA, ["date_key"], "date_key"
        )

    def writers(self, lines_df: DataFrame) -> list[DataStreamWriter]:
        bronze_path = f"{self._folder}/bronze"
        silver_path = f"{self._folder}/silver"
        bronze_df = read_parquet_stream(
            self._spark, bronze_path, DATASET_SCHEMAS["bronze_guests"]
        )
        silver_df = read_parquet_stream(self._spark, silver_path, GUESTS_SCHEMA)
        return [
            to_parquet(sheet_records(lines_df, GUEST_SHEET), bronze_path),
            to_parquet(clean_guests(bronze_df).select(*GUESTS_SCHEMA), silver_path),
            for_each_batch(
                gift_finance(silver_df), self._folder, self._save
            ).outputMode("update"),
        ]

    def read(self) -> DataFrame:
        return self._fact.read()

    def _save(self, updated_totals_df: DataFrame, _batch_id: int) -> None:
        self._fact.put(updated_totals_df)
        self._refresh_declared()


class HourlyArrivals(MergingJob):
    """Counts on-time and late records per hour, using the first record for each sheet row.

    Records must arrive in `landed_at` order. Lateness compares each row's event and ingestion times
    instead of using a watermark, which one mistyped year would advance past all later rows.
    """

    RESULT = "hours"
    _HOUR = {"book_id": "bigint", "date_key": "date", "jam": "int"}
    _COUNTS = bigint_columns(["on_time", "late"])
    _DELIVERY = {
        **SHEET_ROW_KEY,
        "landed_at": TIME,
        "kode_tamu": "string",
        "created_at": TIME,
    }

    def __init__(
        self, spark: SparkSession, folder: str, grace: timedelta = GRACE_PERIOD
    ) -> None:
        super().__init__(spark, folder)
        self._grace = grace
        seen_schema = self._DELIVERY | BATCH_ID
        hourly_schema = self._HOUR | self._COUNTS
        self._seen = self._table(
            "seen", seen_schema, _ROW_KEY, "landed_at", by_sheet_row
        )
        self._hours = self._table(
            self.RESULT, hourly_schema, self._HOUR, "date_key", by_workbook
        )
        self._late = LoadFolder(spark, f"{folder}/late")

    def prepare(self, guests_df: DataFrame) -> DataFrame:
        return guests_df.withColumn(
            "created_at", parse_sheet_time("created_at")
        ).select(*self._DELIVERY)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        earliest_df = top_per_group(batch_df, _ROW_KEY, [asc("landed_at")], 1)
        new_df = record_and_filter_new_rows(batch_id, self._seen, earliest_df)
        arrivals_df = new_df.dropna(subset=["kode_tamu", "created_at"])

        event_time = col("created_at")
        is_late = col("landed_at") >= hour_start(event_time) + (
            timedelta(hours=1) + self._grace
        )
        counts_df = arrivals_df.groupBy(
            "book_id",
            event_time.cast("date").alias("date_key"),
            hour(event_time).alias("jam"),
        ).agg(count_if(~is_late).alias("on_time"), count_if(is_late).alias("late"))
        run_concurrently(
            batch_df.sparkSession,
            partial(self._hours.merge, counts_df, self._add_up, batch_id),
            partial(self._late.append, arrivals_df.filter(is_late), batch_id + 1),
        )

    def read(self) -> DataFrame:
        return self._hours.read()

    def read_late_arrivals(self) -> DataFrame:
        return self._late.read(self._DELIVERY)

    def _add_up(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        by_hour = existing_df.unionByName(new_df).groupBy(*self._HOUR)
        return by_hour.agg(*[F.sum(name).alias(name) for name in self._COUNTS])


class Attendance(MergingJob):
    """Tracks which invitation codes have been issued and checked in, in either order.

    The two streams are unioned and counted per code. Unlike a stream-stream join, this needs no
    time bound and avoids fan-out when many rows share a code.
    """

    RESULT = "codes"
    _CODE = {"book_id": "bigint", "kode_undangan": "string"}
    _COUNTS = bigint_columns(["invitations", "guests"])
    _STATUS = {**_CODE, "status": "string", **_COUNTS, "first_arrival": TIME}
    _SIGHTING = {**SHEET_ROW_KEY, "kode_undangan": "string", "is_guest": "boolean"}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        time_field = {"landed_at": TIME}
        codes_schema = self._STATUS | time_field
        seen_schema = self._SIGHTING | time_field | BATCH_ID
        self._codes = self._table(
            self.RESULT, codes_schema, self._CODE, "landed_at", by_workbook
        )
        self._seen = self._table(
            "seen", seen_schema, self._SIGHTING, "landed_at", by_sheet_row
        )

    def prepare(self, invitations_df: DataFrame, guests_df: DataFrame) -> DataFrame:
        common_cols = [
            *_ROW_KEY,
            "landed_at",
            blank_as_null("kode_undangan").alias("kode_undangan"),
        ]
        issued_df = invitations_df.select(*common_cols, lit(False).alias("is_guest"))
        checkins_df = guests_df.select(
            *common_cols,
            lit(True).alias("is_guest"),
            parse_sheet_time("created_at").alias("first_arrival"),
        )
        return issued_df.unionByName(checkins_df, allowMissingColumns=True).dropna(
            subset=["kode_undangan"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = batch_df.groupBy(*self._SIGHTING).agg(
            F.min("landed_at").alias("landed_at")
        )
        guest_flag = col("is_guest").cast("bigint")
        counts_df = record_and_filter_new_rows(batch_id, self._seen, deduped_df).select(
            *self._CODE,
            "landed_at",
            (1 - guest_flag).alias("invitations"),
            guest_flag.alias("guests"),
        )
        # A redelivered row isn't counted again, but it may have been edited to an earlier time.
        arrival_times_df = batch_df.select(
            *self._CODE, "landed_at", "first_arrival"
        ).dropna()
        changes_df = counts_df.unionByName(arrival_times_df, allowMissingColumns=True)
        self._codes.merge(changes_df, self._add_up, batch_id)

    def read(self) -> DataFrame:
        return self._codes.read().select(*self._STATUS)

    def _add_up(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        status = (
            when(col("guests") == 0, "absent")
            .when(col("invitations") == 0, "uninvited")
            .otherwise("arrived")
        )
        return (
            existing_df.unionByName(new_df, allowMissingColumns=True)
            .groupBy(*self._CODE)
            .agg(
                *[zeroifnull(F.sum(name)).alias(name) for name in self._COUNTS],
                F.min("first_arrival").alias("first_arrival"),
                F.max("landed_at").alias("landed_at"),
            )
            .withColumn("status", status)
        )


class ArrivalWaves(MergingJob):
    """Sessionizes each reception's arrivals into waves. A late row may merge two existing waves."""

    RESULT = "waves"
    _WAVE = {
        "book_id": "bigint",
        "first_arrival": TIME,
        "last_arrival": TIME,
        "arrivals": "bigint",
    }
    _ARRIVAL = {**SHEET_ROW_KEY, "created_at": TIME}

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = WAVE_GAP
    ) -> None:
        super().__init__(spark, folder)
        self._gap = gap
        seen_schema = self._ARRIVAL | BATCH_ID
        wave_key = ["book_id", "first_arrival"]
        self._seen = self._table(
            "seen", seen_schema, self._ARRIVAL, "created_at", by_sheet_row
        )
        self._waves = self._table(
            self.RESULT, self._WAVE, wave_key, "last_arrival", by_workbook
        )

    def prepare(self, guests_df: DataFrame) -> DataFrame:
        return with_arrival_time(guests_df).select(*self._ARRIVAL)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        arrivals_df = record_and_filter_new_rows(
            batch_id, self._seen, batch_df.distinct()
        )
        new_waves_df = arrivals_df.select("book_id", "created_at", "created_at", lit(1))
        self._waves.merge(
            new_waves_df.toDF(*self._WAVE), self._join_up, batch_id, self._nearby
        )

    def read(self) -> DataFrame:
        return self._waves.read()

    def _nearby(self, new_df: DataFrame) -> DataFrame:
        """Find existing waves within `gap` of a day with a new arrival in the same workbook."""
        start = col("first_arrival")
        end = col("last_arrival")
        days = sequence(
            (start - self._gap).cast("date"), (end + self._gap).cast("date")
        )
        wave_days_df = self._waves.shelved_with(new_df).withColumn("day", explode(days))
        arrival_days_df = new_df.select(
            "book_id", start.cast("date").alias("day")
        ).distinct()
        return lookup_join(
            wave_days_df, arrival_days_df, ["book_id", "day"], "left_semi"
        )

    def _join_up(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        waves_df = existing_df.unionByName(new_df)
        return merge_spans(
            waves_df,
            ["book_id"],
            "first_arrival",
            "last_arrival",
            self._gap,
            {"arrivals": F.sum},
        )
