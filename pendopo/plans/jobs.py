"""Refresh job definitions: each job's dependencies and how it writes its dataset.

All jobs are idempotent. Append jobs process only new data, and the others are skipped if their
dataset was already built from the same inputs and parameters. Audit timestamps don't count as
inputs, so a later run time alone leaves gold unchanged.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pendopo.concurrency import run_concurrently
from pendopo.defaults import CALENDAR_END, CALENDAR_START
from pendopo.functions.clock import wall_clock_literal
from pendopo.layers import bronze, gold, landing, silver
from pendopo.layers.landing import RAW_FORECASTS, RAW_SHEETS
from pendopo.operators.calendar import build_calendar
from pendopo.plans import migration
from pendopo.plans.derived import (
    DateIncrementalDerivation,
    Derivation,
    AppendDerivation,
    Run,
    AuditedDerivation,
)
from pendopo.schemas import AUDIT_COLUMNS, GUEST_SHEET, INVITATION_SHEET
from pendopo.sources.versions import Version, digest


@dataclass(frozen=True)
class Job:
    """A refresh job, identified by the dataset it writes.

    Jobs for derived datasets also provide `version`, which returns the dataset's target version.
    """

    dataset: str
    needs: Sequence[str]
    action: Callable[[Run], object]
    version: Callable[[Run], Version] | None = None


def _land_forecasts(run: Run) -> None:
    run.lake.loads(RAW_FORECASTS).create()
    steps = [partial(landing.land_new_responses, run.lake, run.inputs.forecast_docs)]
    if run.import_history:
        steps.append(partial(migration.import_weather_history, run.lake, run.inputs))
    run_concurrently(run.lake.spark, *steps)


def _land_sheet(run: Run, sheet: str) -> None:
    if run.import_history:
        migration.import_sheet_history(run.lake, run.inputs, sheet)
    landing.land_sheet(run.lake, sheet, run.inputs.live_sheet(sheet), run.run_time)


def _append_bronze_weather(run: Run) -> None:
    """Flatten each unprocessed raw load into a bronze load with the same load ID."""
    target = run.lake.loads("bronze_weather")
    target.create()
    ingested_at = wall_clock_literal(run.run_time).alias("ingested_at")
    for load_id in range(
        target.next_load(), run.lake.progress(RAW_FORECASTS).next_load()
    ):
        lines_df = run.lake.read(RAW_FORECASTS, [load_id])
        target.append(
            bronze.flatten_documents(lines_df, "line", [ingested_at]), load_id
        )


def _calendar_version(_run: Run) -> Version:
    return Version(digest(CALENDAR_START, CALENDAR_END))


def _replace_calendar(run: Run) -> None:
    if run.lake.version("gold_calendar") != (version := _calendar_version(run)):
        run.lake.replace("gold_calendar", build_calendar(run.lake.spark), version)


def _bronze_sheet_derivation(dataset: str, sheet: str) -> Derivation:
    return AppendDerivation(
        dataset, [RAW_SHEETS[sheet]], partial(bronze.sheet_records, sheet=sheet)
    )


_distinct_derivation = partial(AuditedDerivation, stamps=AUDIT_COLUMNS, distinct=True)

_DERIVATIONS = [
    _bronze_sheet_derivation("bronze_guests", GUEST_SHEET),
    _bronze_sheet_derivation("bronze_invitations", INVITATION_SHEET),
    _distinct_derivation(
        "silver_weather", ["bronze_weather"], silver.weather, by_day_of="local_datetime"
    ),
    _distinct_derivation("silver_locations", ["bronze_weather"], silver.locations),
    AuditedDerivation(
        "silver_guests",
        ["bronze_guests"],
        silver.guests,
        by_day_of="created_at",
        stamps=["updated_at"],
    ),
    AuditedDerivation(
        "silver_invitations",
        ["bronze_invitations"],
        silver.invitations,
        stamps=AUDIT_COLUMNS,
    ),
    AppendDerivation("gold_dim_weather", ["silver_weather"], gold.dimension),
    AppendDerivation("gold_dim_locations", ["silver_locations"], gold.dimension),
    AppendDerivation("gold_dim_guests", ["silver_guests"], gold.dimension),
    AppendDerivation("gold_dim_invitations", ["silver_invitations"], gold.dimension),
    Derivation(
        "gold_attendance",
        ["silver_invitations", "silver_guests"],
        gold.attendance,
        order_by=["date_key"],
        dated_by="silver_invitations",
    ),
    DateIncrementalDerivation(
        "gold_hourly_arrivals",
        ["silver_guests"],
        gold.hourly_arrivals,
        order_by=["date_key", "jam"],
    ),
    DateIncrementalDerivation(
        "gold_gift_finance", ["silver_guests"], gold.gift_finance, order_by=["date_key"]
    ),
    DateIncrementalDerivation(
        "gold_daily_weather",
        ["silver_weather", "silver_locations"],
        gold.daily_weather,
        parameters=["village"],
        order_by=["date_key", "lokasi_id"],
        time="local_datetime",
    ),
]

# Topologically ordered: every job comes after its dependencies.
JOBS = {
    job.dataset: job
    for job in [
        Job(RAW_FORECASTS, [], _land_forecasts),
        *[
            Job(raw, [], partial(_land_sheet, sheet=sheet))
            for sheet, raw in RAW_SHEETS.items()
        ],
        Job("bronze_weather", [RAW_FORECASTS], _append_bronze_weather),
        Job("gold_calendar", [], _replace_calendar, _calendar_version),
        *[
            Job(spec.dataset, spec.needs, spec.update, spec.version)
            for spec in _DERIVATIONS
        ],
    ]
}

WEATHER_GOLD = ("gold_dim_weather", "gold_dim_locations", "gold_daily_weather")
RECEPTION_FACTS = ("gold_attendance", "gold_hourly_arrivals", "gold_gift_finance")
RECEPTION_GOLD = ("gold_dim_guests", "gold_dim_invitations", *RECEPTION_FACTS)
GOLD = ("gold_calendar", *WEATHER_GOLD, *RECEPTION_GOLD)
