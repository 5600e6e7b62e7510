"""Scheduler entry points: one per pipeline and one for the whole lake.

The first call on a lake folder imports historical data; later calls ingest only new data. Calls are
safe to retry after an interruption or failure: completed work is skipped and nothing is ingested
twice. Runs scheduled every minute should set `incremental` to process only new rows.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame

from pendopo.defaults import RUN_TIME, VILLAGE
from pendopo.plans.derived import Run
from pendopo.plans.jobs import RECEPTION_GOLD, WEATHER_GOLD
from pendopo.plans.refresh import build, refresh, row_counts
from pendopo.schemas import DATASET_SCHEMAS
from pendopo.sources.inputs import Inputs
from pendopo.sources.lake import Lake


def refresh_weather(
    inputs: Inputs,
    lake_root: str,
    village: str = VILLAGE,
    run_time: datetime = RUN_TIME,
    incremental: bool = False,
) -> DataFrame:
    """Process fetched responses from raw through gold and return the daily weather fact table."""
    lake = Lake(inputs.spark, lake_root)
    run = Run(
        lake, inputs, run_time, village, import_history=True, incremental=incremental
    )
    build(run, *WEATHER_GOLD)
    return lake.read("gold_daily_weather")


def refresh_receptions(
    inputs: Inputs,
    lake_root: str,
    run_time: datetime = RUN_TIME,
    incremental: bool = False,
) -> DataFrame:
    """Process new sheet rows from raw through gold and return the facts joined by date."""
    lake = Lake(inputs.spark, lake_root)
    run = Run(lake, inputs, run_time, import_history=True, incremental=incremental)
    build(run, *RECEPTION_GOLD)
    hour_counts_df = lake.read("gold_hourly_arrivals").groupBy("date_key").count()
    return (
        lake.read("gold_attendance")
        .join(lake.read("gold_gift_finance"), "date_key", "left")
        .join(
            hour_counts_df.withColumnRenamed("count", "arrival_hours"),
            "date_key",
            "left",
        )
        .fillna({"arrival_hours": 0})
    )


def refresh_all(
    inputs: Inputs,
    lake_root: str,
    village: str = VILLAGE,
    run_time: datetime = RUN_TIME,
    jobs: Collection[str] | None = None,
    incremental: bool = False,
) -> DataFrame:
    """Run both pipelines, or only `jobs`, and return the row count of every complete dataset."""
    lake = Lake(inputs.spark, lake_root)
    run = Run(
        lake, inputs, run_time, village, import_history=True, incremental=incremental
    )
    refresh(run, jobs)
    return row_counts(
        lake, [dataset for dataset in DATASET_SCHEMAS if lake.version(dataset)]
    )
