"""Streaming jobs for the weather pipeline."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from pendopo.analytics.weather import village_daily_weather
from pendopo.layers.bronze import extract_response_readings
from pendopo.layers.current import SLOT_SORT_KEY, newest_per_slot, slot_forecasts
from pendopo.layers.silver import distinct_readings
from pendopo.operators.history import build_versions
from pendopo.operators.joins import lookup_join
from pendopo.schemas import (
    CURRENT_FORECASTS_SCHEMA,
    DATASET_SCHEMAS,
    READING_FIELDS,
    SLOT_KEY,
    VILLAGE_DAILY_WEATHER_SCHEMA,
    VILLAGE_KEY,
    WEATHER_SCHEMA,
)
from pendopo.sources.scratch import cached
from pendopo.sources.shelves import REGENCY_BUCKETS, by_regency
from pendopo.streaming.job import MergingJob, StreamingJob
from pendopo.streaming.running import read_sink, to_parquet
from pendopo.streaming.state import BATCH_ID, with_batch_id

HEAVY_RAIN_MM = 10.0


class BronzeWeather(StreamingJob):
    """Flattens each forecast response into the bronze layer exactly once."""

    RESULT = "readings"

    def writers(self, responses_df: DataFrame) -> list[DataStreamWriter]:
        return [
            to_parquet(
                extract_response_readings(responses_df), f"{self._folder}/{self.RESULT}"
            )
        ]

    def read(self) -> DataFrame:
        schema = {"doc_id": "bigint", **DATASET_SCHEMAS["bronze_weather"]}
        return read_sink(self._spark, f"{self._folder}/{self.RESULT}", schema)


class SilverWeather(MergingJob):
    """Incrementally appends typed, deduplicated bronze readings to the silver layer."""

    RESULT = "readings"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._readings = self._table(
            self.RESULT, WEATHER_SCHEMA, key=WEATHER_SCHEMA, time="local_datetime"
        )

    def prepare(self, bronze_df: DataFrame) -> DataFrame:
        return bronze_df.select(*READING_FIELDS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._readings.append_unseen(distinct_readings(batch_df))

    def read(self) -> DataFrame:
        return self._readings.read()


class DailyWeather(MergingJob):
    """Maintains the daily weather fact table for each village.

    A revision can raise a minimum or change the mode, so running aggregates won't work. The job
    upserts the latest forecast per slot and recomputes the village-days affected by each batch.
    """

    RESULT = "days"
    _DAY = [*VILLAGE_KEY, "date_key"]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        partitioned_table = partial(self._table, shelf=by_regency)
        self._slots = partitioned_table(
            "slots", CURRENT_FORECASTS_SCHEMA, SLOT_KEY, "local_datetime"
        )
        self._days = partitioned_table(
            self.RESULT, VILLAGE_DAILY_WEATHER_SCHEMA, self._DAY, "date_key"
        )
        if not self._slots.shelves() <= set(map(str, range(REGENCY_BUCKETS))):
            raise ValueError(
                f"{folder} is shelved in another way; start the job in a new folder"
            )

    def prepare(self, responses_df: DataFrame) -> DataFrame:
        return slot_forecasts(extract_response_readings(responses_df))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        date_key = col("local_datetime").cast("date")
        with cached(batch_df):
            slots_df = self._slots.read(self._slots.upsert(batch_df, newest_per_slot))
            day_keys_df = (
                batch_df.withColumn("date_key", date_key).select(*self._DAY).distinct()
            )
            affected_df = lookup_join(
                slots_df.withColumn("date_key", date_key),
                day_keys_df,
                self._DAY,
                "left_semi",
            )
            self._days.put(village_daily_weather(affected_df))

    def read(self) -> DataFrame:
        return self._days.read()


class RainAlerts(MergingJob):
    """Logs an alert when heavy rain is forecast for a slot and when a revision clears it.

    Loads must arrive in order and must not be split across batches. The log also serves as the
    job's state: a slot's latest alert determines whether it is currently flagged for heavy rain.
    """

    RESULT = "alerts"
    NEEDS_WHOLE_LOADS = True
    _LOAD = [*SLOT_KEY, "ingested_at"]
    _ALERT = {
        **{name: CURRENT_FORECASTS_SCHEMA[name] for name in _LOAD},
        "alert": "string",
        "precipitation": "double",
    }

    def __init__(
        self, spark: SparkSession, folder: str, threshold_mm: float = HEAVY_RAIN_MM
    ) -> None:
        super().__init__(spark, folder)
        self._heavy_from = threshold_mm
        self._log = self._table(
            self.RESULT, self._ALERT | BATCH_ID, self._LOAD, "local_datetime"
        )

    def prepare(self, bronze_df: DataFrame) -> DataFrame:
        is_heavy_rain = col("precipitation") >= self._heavy_from
        alert = when(is_heavy_rain, "raised").otherwise("cleared")
        return slot_forecasts(bronze_df).withColumn("alert", alert).select(*self._ALERT)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._log.recover()
        with cached(batch_df):
            logged_df = self._log.read(self._log.weeks_of(batch_df))
            prior_alerts_df = logged_df.filter(col("batch_id") < batch_id).select(
                *self._ALERT
            )
            states_df = batch_df.dropna().unionByName(prior_alerts_df)
            changes_df = (
                build_versions(
                    states_df,
                    SLOT_SORT_KEY,
                    "ingested_at",
                    ["alert"],
                    carry=["precipitation"],
                )
                .filter((col("version_no") > 1) | (col("alert") == "raised"))
                .withColumnRenamed("valid_from", "ingested_at")
            )
            # Exclude alerts already logged by earlier batches or an interrupted attempt at this one.
            new_alerts_df = changes_df.join(logged_df, self._LOAD, "left_anti")
            self._log.append(with_batch_id(new_alerts_df, batch_id))

    def read(self) -> DataFrame:
        return self._log.read().select(*self._ALERT)
