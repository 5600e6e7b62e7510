"""Entry points that run data quality audits on a folder of input tables.

Quarantined rows are written to `folder`, or by default to scratch storage that lasts until the
application exits.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pendopo.concurrency import run_concurrently
from pendopo.functions.clock import wall_clock_literal
from pendopo.plans.derived import Run
from pendopo.plans.jobs import RECEPTION_FACTS
from pendopo.plans.refresh import build
from pendopo.quality import (
    coverage,
    integrity,
    json_drift,
    profiling,
    reconciliation,
    validation,
)
from pendopo.schemas import SHEET_FIELDS
from pendopo.sources.inputs import Inputs
from pendopo.sources.lake import Lake
from pendopo.sources.scratch import resolve_output_path, create_scratch_folder

LAST_BUILT_AT = datetime(2026, 2, 1)


def json_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw JSON fields with their types, frequencies and first/last seen times."""
    inputs = Inputs(spark, data_dir)
    forecasts_df = inputs.forecast_docs.select(lit("forecast"), "fetched_at", "body")
    sheets_df = inputs.landed_lines.select("sheet", "landed_at", "line")
    return json_drift.build_field_inventory(
        forecasts_df.union(sheets_df).toDF("source", "seen_at", "text")
    )


def forecast_document_audit(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the status of every forecast response, so none is silently dropped or truncated."""
    responses_df = Inputs(spark, data_dir).forecast_docs
    return validation.audit_documents(
        responses_df, resolve_output_path(spark, folder, "document_audit")
    )


def guest_validation(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return invalid landed guest rows with their validation errors."""
    inputs = Inputs(spark, data_dir)
    path = resolve_output_path(spark, folder, "guest_validation")
    quarantined_df = validation.validate_guests(
        inputs.guest_rows, inputs.invitation_rows, path
    )
    return quarantined_df.select("book_id", "row_no", "landed_at", "faults")


def forecast_validation(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count readings that fail each location, time, time zone and measure rule, by load date."""
    quarantine_path = resolve_output_path(
        spark, folder, "forecast_validation/quarantine"
    )
    return validation.validate_forecasts(
        Inputs(spark, data_dir).forecast_rows, quarantine_path
    )


def forecast_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each village's forecast gaps with the number of missing slots."""
    return coverage.find_forecast_gaps(Inputs(spark, data_dir).forecast_rows)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, padding, distinct values and lengths for each bronze string column."""
    inputs = Inputs(spark, data_dir)
    return profiling.profile_text_columns(
        {
            "forecast_rows": inputs.forecast_rows,
            "guest_rows": inputs.guest_rows,
            "invitation_rows": inputs.invitation_rows,
        }
    )


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report replayed rows, missing rows and cursor state for each sheet."""
    inputs = Inputs(spark, data_dir)
    landed_by_sheet = {sheet: inputs.landed_rows(sheet) for sheet in SHEET_FIELDS}
    return integrity.audit_landing(landed_by_sheet, inputs.sheet_cursors)


def surrogate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit whether location IDs map one-to-one to locations."""
    return integrity.audit_location_keys(Inputs(spark, data_dir).forecast_rows)


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invitation codes that fan out in the attendance join, with their extra row counts."""
    inputs = Inputs(spark, data_dir)
    return integrity.audit_join_fanout(inputs.invitation_rows, inputs.guest_rows)


def _build_reception_lake(inputs: Inputs, landed: Column, *datasets: str) -> Lake:
    bronze_dfs = {
        "bronze_guests": inputs.guest_rows.filter(landed),
        "bronze_invitations": inputs.invitation_rows.filter(landed),
    }
    return build(
        Run(
            Lake(inputs.spark, create_scratch_folder(inputs.spark, "lake"), bronze_dfs)
        ),
        *datasets
    )


def sql_reconcile_marts(
    spark: SparkSession, data_dir: str, last_built_at: datetime = LAST_BUILT_AT
) -> DataFrame:
    """Reconcile the reception facts as of `last_built_at` against current silver data."""
    inputs = Inputs(spark, data_dir)
    landed_before_cutoff = col("landed_at") < wall_clock_literal(last_built_at)
    stored_lake, current_lake = run_concurrently(
        spark,
        partial(_build_reception_lake, inputs, landed_before_cutoff, *RECEPTION_FACTS),
        partial(
            _build_reception_lake,
            inputs,
            lit(True),
            "silver_guests",
            "silver_invitations",
        ),
    )
    return reconciliation.reconcile_facts(stored_lake, current_lake)


def calendar_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reception fact dates that are missing from the calendar dimension."""
    lake = _build_reception_lake(
        Inputs(spark, data_dir), lit(True), "gold_calendar", *RECEPTION_FACTS
    )
    fact_dfs = {dataset: lake.read(dataset) for dataset in RECEPTION_FACTS}
    return reconciliation.find_dates_outside_calendar(
        fact_dfs, lake.read("gold_calendar")
    )
