"""The `pendopo` command: refresh a lake, query it, run streams and reports."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pendopo.analytics import queries as analytics_queries
from pendopo.defaults import VILLAGE
from pendopo.maintenance import queries as maintenance_queries
from pendopo.maintenance.compaction import CompactionError, compact_bronze_weather
from pendopo.models import queries as model_queries
from pendopo.plans import chains
from pendopo.plans import queries as lake_queries
from pendopo.plans.catalog import TABLES, declare_schema
from pendopo.plans.derived import Run
from pendopo.plans.jobs import JOBS
from pendopo.plans.live import GoldPublisher, latest_version
from pendopo.plans.refresh import IncompleteInputError
from pendopo.quality import queries as quality_queries
from pendopo.schemas import INPUT_SCHEMAS
from pendopo.session import create_cluster_session, create_local_session
from pendopo.sources.files import write_parquet
from pendopo.sources.inputs import BRONZE_TABLES, Inputs
from pendopo.sources.lake import Lake
from pendopo.sources.lease import LeaseHeldError, LeaseLostError
from pendopo.streaming import queries as stream_queries
from pendopo.streaming import receptions, weather
from pendopo.streaming.catalog import TABLE_NAMES, register_live_tables
from pendopo.streaming.running import (
    read_line_stream,
    read_parquet_stream,
    run_available,
    start_queries,
)

logger = logging.getLogger(__name__)

QUERIES = {
    name: function
    for module in (
        lake_queries,
        quality_queries,
        maintenance_queries,
        analytics_queries,
        stream_queries,
        model_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Streaming jobs and their source types. Each type is an input table name or raw text lines.
_RAW_LINES = "raw guest lines"
STREAMS = {
    "bronze_weather": (weather.BronzeWeather, ["forecast_docs"]),
    "silver_weather": (weather.SilverWeather, ["forecast_rows"]),
    "daily_weather": (weather.DailyWeather, ["forecast_docs"]),
    "rain_alerts": (weather.RainAlerts, ["forecast_rows"]),
    "silver_guests": (receptions.SilverGuests, ["guest_rows"]),
    "hourly_arrivals": (receptions.HourlyArrivals, ["guest_rows"]),
    "arrival_waves": (receptions.ArrivalWaves, ["guest_rows"]),
    "attendance": (receptions.Attendance, ["invitation_rows", "guest_rows"]),
    "gift_finance": (receptions.GiftFinance, [_RAW_LINES]),
}


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


# The argparse converter and metavar for each query parameter type. Other types stay strings.
_PARAMETER_TYPES = {
    int: (int, "NUMBER"),
    float: (float, "NUMBER"),
    date: (date.fromisoformat, "DATE"),
    datetime: (datetime.fromisoformat, "TIME"),
    timedelta: (_minutes, "MINUTES"),
}


def _query_parameters(query: Callable) -> list[inspect.Parameter]:
    """Return a query's parameters, excluding the session and the input directory."""
    return list(inspect.signature(query).parameters.values())[2:]


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Land what is new and bring the layers of a lake up to date."""
    inputs = Inputs(spark, options.inputs)
    run_time = options.run_time or datetime.now(UTC)
    incremental = options.run_time is None
    counts_df = chains.refresh_all(
        inputs, options.lake, options.village, run_time, options.job, incremental
    )
    counts_df.show(truncate=False)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Declare bronze, silver and gold over a lake, and live over the streams; run a statement."""
    for schema in TABLES:
        declare_schema(Lake(spark, options.lake), schema)
    if options.streams:
        job_classes = {
            name: job_cls
            for name, (job_cls, _) in STREAMS.items()
            if job_cls in TABLE_NAMES
        }
        jobs = [
            job_cls(spark, f"{options.streams}/{name}")
            for name, job_cls in job_classes.items()
        ]
        register_live_tables(spark, jobs, f"{options.lake}/schemas/live")
    _write_or_show(spark.sql(options.statement), options)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Collapse the repeated readings of a lake's bronze weather."""
    compact_bronze_weather(Lake(spark, options.lake))


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Publish a complete version of gold whenever the input has grown."""
    inputs = Inputs(spark, options.inputs)
    lake = Lake(spark, options.lake or options.folder)

    def create_run_context() -> Run:
        inputs_to_land = inputs if options.lake else None
        now = datetime.now(UTC)
        return Run(
            lake,
            inputs_to_land,
            now,
            options.village,
            import_history=True,
            incremental=True,
        )

    publisher = GoldPublisher(spark, options.folder, create_run_context)
    if not options.lake:
        table_paths = {table: inputs.path(table) for table in BRONZE_TABLES.values()}
        _run_streams(spark, publisher.following(table_paths), options)
    elif options.once:
        publisher.publish()
    else:
        _run_streams(spark, publisher.writers(), options)


def _read_published(spark: SparkSession, options: Namespace) -> None:
    """Run a statement on the newest complete version of gold that `publish` has made."""
    version = latest_version(spark, options.folder)
    if version is None:
        raise SystemExit(f"nothing has been published in {options.folder}")
    _write_or_show(version.open_session().sql(options.statement), options)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Keep a table current from folders in which files keep arriving."""
    job_cls, source_types = STREAMS[options.name]
    if len(options.source) != len(source_types):
        raise SystemExit(
            f"{options.name} needs one --source for each of: {', '.join(source_types)}"
        )
    if options.batch_bytes and job_cls.NEEDS_WHOLE_LOADS:
        raise SystemExit(
            f"{options.name} needs each load whole, so it takes no --batch-bytes"
        )
    read_options = (
        {"maxBytesPerTrigger": str(options.batch_bytes)} if options.batch_bytes else {}
    )

    def read_source(path: str, source_type: str) -> DataFrame:
        if source_type == _RAW_LINES:
            return read_line_stream(spark, path, **read_options)
        return read_parquet_stream(
            spark, path, INPUT_SCHEMAS[source_type], **read_options
        )

    _run_streams(
        spark,
        job_cls(spark, options.folder).writers(
            *map(read_source, options.source, source_types)
        ),
        options,
    )


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a report, audit, model or other one-call query over the input tables."""
    query = QUERIES[options.name]
    query_kwargs = {
        param.name: getattr(options, param.name) for param in _query_parameters(query)
    }
    _write_or_show(query(spark, options.inputs, **query_kwargs), options)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        write_parquet(df, options.output, mode="errorifexists")
    else:
        df.show(options.rows, truncate=False)


def _run_streams(
    spark: SparkSession, writers: Sequence[DataStreamWriter], options: Namespace
) -> None:
    if options.once:
        run_available(writers)
    else:
        start_queries(writers, timedelta(seconds=options.every))
        spark.streams.awaitAnyTermination()


def _shared_option(*flags: str, **kwargs) -> ArgumentParser:
    """Create a parent parser for an option shared by several subcommands."""
    parser = ArgumentParser(add_help=False)
    parser.add_argument(*flags, **kwargs)
    return parser


def _add_queries(parser: ArgumentParser, parents: Sequence[ArgumentParser]) -> None:
    """Add one subcommand per query, with an option for each of its parameters."""
    subparsers = parser.add_subparsers(
        dest="name", required=True, metavar="name", help="see `pendopo list`"
    )
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, description=inspect.getdoc(query), parents=parents
        )
        for param in _query_parameters(query):
            converter, metavar = _PARAMETER_TYPES.get(param.annotation, (str, None))
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=converter,
                metavar=metavar,
                default=param.default,
                help="default: %(default)s",
            )


def _build_parser() -> ArgumentParser:
    lake_option = _shared_option(
        "--lake", required=True, help="root folder of the lake"
    )
    inputs_option = _shared_option(
        "--inputs", required=True, help="folder of the input tables"
    )
    folder_option = _shared_option(
        "--folder", required=True, help="folder for results and saved progress"
    )
    village_option = _shared_option(
        "--village", default=VILLAGE, help="village of the daily weather fact"
    )
    output_options = [
        _shared_option(
            "--output", help="new folder to write the whole result to, as Parquet"
        ),
        _shared_option(
            "--rows", type=int, default=20, help="rows to print if there is no --output"
        ),
    ]
    trigger_options = [
        _shared_option(
            "--every",
            type=float,
            default=60,
            metavar="SECONDS",
            help="time between ticks",
        ),
        _shared_option(
            "--once", action="store_true", help="take what has arrived, then stop"
        ),
    ]
    parser = ArgumentParser(prog="pendopo", description=__doc__)
    parser.add_argument(
        "--local", action="store_true", help="run on this machine's cores"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=action.__doc__, parents=parents)
        subparser.set_defaults(action=action)
        return subparser

    refresh_parser = add_command(
        "refresh", _refresh, lake_option, inputs_option, village_option
    )
    refresh_parser.add_argument(
        "--job", action="append", choices=JOBS, help="run only this job"
    )
    refresh_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="rebuild in full, with this audit stamp",
    )
    sql_parser = add_command("sql", _sql, lake_option, *output_options)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--streams", help="folder with a subfolder named after each stream"
    )
    add_command("compact", _compact, lake_option)
    add_command(
        "publish",
        _publish,
        inputs_option,
        folder_option,
        village_option,
        *trigger_options,
    ).add_argument(
        "--lake",
        help="land new input in this lake at every tick, and publish from that",
    )
    add_command("read", _read_published, folder_option, *output_options).add_argument(
        "statement"
    )
    stream_parser = add_command("stream", _stream, folder_option, *trigger_options)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--source", action="append", required=True, help="folder to watch"
    )
    stream_parser.add_argument(
        "--batch-bytes", type=int, help="most input to take per batch"
    )
    _add_queries(add_command("query", _query), [inputs_option, *output_options])
    subparsers.add_parser("list", help="List the one-call queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pendopo").setLevel(logging.INFO)
    try:
        options.action(
            create_local_session() if options.local else create_cluster_session(),
            options,
        )
    except (
        CompactionError,
        IncompleteInputError,
        LeaseHeldError,
        LeaseLostError,
    ) as error:
        logger.error("%s", error)
        return 1
    return 0
