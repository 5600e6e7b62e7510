"""Entry points that replay a folder of input tables through the streaming jobs.

All rows are delivered oldest first in several batches, and the job is stopped and restarted
between batches. Each replay returns the job's final output table.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from pendopo.concurrency import run_concurrently
from pendopo.defaults import RESUME_AT
from pendopo.functions.json_text import to_single_line
from pendopo.plans.catalog import describe_tables
from pendopo.schemas import GUEST_SHEET
from pendopo.sources.inputs import Inputs
from pendopo.sources.scratch import materialize, create_scratch_folder
from pendopo.streaming import receptions, weather
from pendopo.streaming.catalog import register_live_tables
from pendopo.streaming.job import StreamingJob
from pendopo.streaming.replay import LineReplay, Replay, replay
from pendopo.streaming.running import run_available


def _folder(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "stream")


def _process_available(job: StreamingJob, feeds: Sequence[Replay]) -> None:
    """Resume a job from its checkpoint, process all available data and stop."""
    run_available(job.writers(*[feed.stream() for feed in feeds]))


def _replay_and_read(job: StreamingJob, *feeds: Replay) -> DataFrame:
    replay(feeds, partial(_process_available, job, feeds))
    return job.read()


def _response_replay(
    spark: SparkSession, data_dir: str, cut_at: datetime | None = None
) -> Replay:
    return Replay(Inputs(spark, data_dir).forecast_docs, "fetched_at", cut_at=cut_at)


def _readings(
    spark: SparkSession, data_dir: str, cut_at: datetime | None = None
) -> Replay:
    return Replay(Inputs(spark, data_dir).forecast_rows, "ingested_at", cut_at=cut_at)


def _guests(
    spark: SparkSession, data_dir: str, cut_at: datetime | None = None
) -> Replay:
    return Replay(Inputs(spark, data_dir).guest_rows, "landed_at", cut_at=cut_at)


def _invitation_replay(
    spark: SparkSession, data_dir: str, cut_at: datetime | None = None
) -> Replay:
    return Replay(Inputs(spark, data_dir).invitation_rows, "landed_at", cut_at=cut_at)


def _guest_line_replay(
    spark: SparkSession, data_dir: str, cut_at: datetime | None = None
) -> Replay:
    lines_df = Inputs(spark, data_dir).landed_lines.filter(col("sheet") == GUEST_SHEET)
    return LineReplay(
        lines_df.withColumn("line", to_single_line("line")), "landed_at", cut_at=cut_at
    )


def stream_bronze_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze weather by flattening each incoming document exactly once."""
    return _replay_and_read(
        weather.BronzeWeather(spark, _folder(spark)), _response_replay(spark, data_dir)
    )


def stream_silver_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver weather by incrementally appending deduplicated readings from bronze."""
    return _replay_and_read(
        weather.SilverWeather(spark, _folder(spark)), _readings(spark, data_dir)
    )


def stream_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily weather per village, updating it as documents arrive."""
    return _replay_and_read(
        weather.DailyWeather(spark, _folder(spark)), _response_replay(spark, data_dir)
    )


def stream_rain_alerts(
    spark: SparkSession, data_dir: str, heavy_from: float = weather.HEAVY_RAIN_MM
) -> DataFrame:
    """Build the log of heavy-rain alerts raised and cleared as forecasts are revised."""
    job = weather.RainAlerts(spark, _folder(spark), heavy_from)
    return _replay_and_read(job, _readings(spark, data_dir))


def stream_silver_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned guest book, deduplicated to one record per sheet row."""
    return _replay_and_read(
        receptions.SilverGuests(spark, _folder(spark)), _guests(spark, data_dir)
    )


def stream_hourly_arrivals(
    spark: SparkSession, data_dir: str, grace: timedelta = receptions.GRACE_PERIOD
) -> DataFrame:
    """Count arrivals per reception and hour, split into on-time and late-arriving records."""
    job = receptions.HourlyArrivals(spark, _folder(spark), grace)
    return _replay_and_read(job, _guests(spark, data_dir))


def stream_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each invitation code as arrived, absent or uninvited."""
    job = receptions.Attendance(spark, _folder(spark))
    return _replay_and_read(
        job, _invitation_replay(spark, data_dir), _guests(spark, data_dir)
    )


def stream_arrival_waves(
    spark: SparkSession, data_dir: str, gap: timedelta = receptions.WAVE_GAP
) -> DataFrame:
    """Sessionize each reception's arrivals into waves separated by more than `gap`."""
    return _replay_and_read(
        receptions.ArrivalWaves(spark, _folder(spark), gap), _guests(spark, data_dir)
    )


def stream_gift_finance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the finance fact table from raw guest lines via bronze and silver."""
    return _replay_and_read(
        receptions.GiftFinance(spark, _folder(spark)),
        _guest_line_replay(spark, data_dir),
    )


def catalog_stream_tables(
    spark: SparkSession, data_dir: str, resume_at: datetime = RESUME_AT
) -> DataFrame:
    """Register six streams' outputs in the `live` schema and profile the tables after each stage.

    Stage 1 processes the data before `resume_at`, and stage 2 adds the remainder. The tables are
    registered only once.
    """
    feeds = guests, invitations, lines, readings, responses = [
        create_feed(spark, data_dir, resume_at)
        for create_feed in (
            _guests,
            _invitation_replay,
            _guest_line_replay,
            _readings,
            _response_replay,
        )
    ]
    feeds_by_class = {
        receptions.SilverGuests: [guests],
        weather.SilverWeather: [readings],
        receptions.Attendance: [invitations, guests],
        receptions.HourlyArrivals: [guests],
        receptions.GiftFinance: [lines],
        weather.DailyWeather: [responses],
    }
    jobs = {
        job_cls(spark, _folder(spark)): job_feeds
        for job_cls, job_feeds in feeds_by_class.items()
    }
    tables = register_live_tables(spark, jobs, _folder(spark))
    stage_profiles = []

    def run_stage() -> None:
        run_concurrently(
            spark,
            *[
                partial(_process_available, job, job_feeds)
                for job, job_feeds in jobs.items()
            ]
        )
        profile_df = describe_tables(spark, tables).select(
            lit(len(stage_profiles) + 1).alias("stage"),
            "table_name",
            "column_name",
            "row_count",
            "filled_count",
            when(col("column_name") != "book_id", col("total")).alias("total"),
        )
        stage_profiles.append(materialize(profile_df))

    replay(feeds, run_stage)
    return reduce(DataFrame.union, stage_profiles)
