"""The `live` SQL schema: external tables defined directly over the streaming jobs' output files."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from pendopo.sources.catalog import ExternalTable, create_schema
from pendopo.streaming import receptions, weather
from pendopo.streaming.job import StreamingJob

SCHEMA = "live"

TABLE_NAMES = {
    receptions.SilverGuests: "tamu",
    weather.SilverWeather: "cuaca",
    receptions.Attendance: "fact_kehadiran",
    receptions.HourlyArrivals: "fact_grafik_kehadiran_perjam",
    receptions.GiftFinance: "fact_keuangan",
    weather.DailyWeather: "fact_cuaca_harian",
}


def register_live_tables(
    spark: SparkSession, jobs: Iterable[StreamingJob], schema_folder: str
) -> list[ExternalTable]:
    """Register each job's output as an external table, which the job refreshes after every batch.

    Other applications see new files after `REFRESH TABLE`, or once
    `spark.sql.metadataCacheTTLSeconds` has elapsed. Dropping a table keeps its files.
    """
    create_schema(spark, SCHEMA, schema_folder)
    return [job.declare(SCHEMA, TABLE_NAMES[type(job)]) for job in jobs]
