"""Maintain the current forecast table and build the forecast revision history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from pendopo.layers.current import SLOT_SORT_KEY, current_forecasts, slot_forecasts
from pendopo.operators.history import build_versions
from pendopo.operators.portions import repartition_by_key, tasks_for
from pendopo.schemas import (
    CURRENT_FORECASTS_SCHEMA,
    FORECAST_VALUES,
    SLOT_KEY,
    bigint_columns,
)
from pendopo.sources.filesystem import Location
from pendopo.sources.scratch import materialize, temporary_steps
from pendopo.sources.tables import WeeklyTable

_FIRST_LOAD = 0
_LOAD_AUDIT_COLUMNS = bigint_columns(["inserted_by", "changed_by"])


def revision_history(bronze: DataFrame) -> DataFrame:
    """Return each slot's SCD Type 2 history, with versions valid from ingestion to the next change."""
    history = build_versions(
        slot_forecasts(bronze), SLOT_SORT_KEY, "ingested_at", FORECAST_VALUES
    )
    return history.select(
        *SLOT_KEY, "version_no", *FORECAST_VALUES, "valid_from", "valid_to"
    )


class ForecastTable:
    """Current forecast per village and slot, with the IDs of the loads that inserted and updated it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = {**CURRENT_FORECASTS_SCHEMA, **_LOAD_AUDIT_COLUMNS}
        self._table = WeeklyTable(spark, path, schema, SLOT_KEY, "local_datetime")
        self._last_load = Location(spark, f"{path}.last_load")

    def exists(self) -> bool:
        return self._table.exists()

    def rebuild(self, bronze: DataFrame) -> None:
        """Overwrite the table with the latest forecasts in `bronze`, recorded as load 0."""
        with temporary_steps():
            self._table.replace(
                _with_load_audit_columns(current_forecasts(bronze), _FIRST_LOAD)
            )

    def merge(self, bronze: DataFrame) -> int:
        """Upsert bronze rows and return the load ID.

        Rows may arrive out of order: an older forecast never overwrites a newer one. An interrupted
        load reuses its ID on retry.
        """
        load_id = int(self._last_load.read_text() or _FIRST_LOAD) + 1
        with temporary_steps():
            # Materialize first: the rows often come from documents that are expensive to reparse.
            updates = current_forecasts(materialize(bronze))
            self._table.upsert(
                _with_load_audit_columns(updates, load_id), _merge_latest_forecasts
            )
        self._last_load.write_text(str(load_id))
        return load_id

    def read(self) -> DataFrame:
        return self._table.read().select(*CURRENT_FORECASTS_SCHEMA)

    def read_with_outcome(self, load_id: int) -> DataFrame:
        """Return all forecasts with their merge `outcome`: `inserted`, `updated` or `kept`.

        `load_id` must identify the latest load.
        """
        outcome = (
            when(col("inserted_by") == load_id, "inserted")
            .when(col("changed_by") == load_id, "updated")
            .otherwise("kept")
        )
        return self._table.read().select(
            *CURRENT_FORECASTS_SCHEMA, outcome.alias("outcome")
        )


def _with_load_audit_columns(forecasts: DataFrame, load_id: int) -> DataFrame:
    return forecasts.withColumns(
        dict.fromkeys(_LOAD_AUDIT_COLUMNS, lit(load_id).cast("bigint"))
    )


def _merge_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Keep the latest forecast per slot. Ties go to the earlier load, so replays are no-ops.

    Each slot has at most two rows. Repartition first so that scan tasks don't each sort their files.
    """
    tiebreaker = (-col("changed_by")).alias("seniority")
    latest = F.max(struct("ingested_at", *FORECAST_VALUES, tiebreaker, "changed_by"))
    return (
        repartition_by_key(forecasts, SLOT_SORT_KEY, tasks_for(forecasts))
        .groupBy(*SLOT_SORT_KEY)
        .agg(latest.alias("newest"), F.min("inserted_by").alias("inserted_by"))
        .select(*SLOT_KEY, "newest.*", "inserted_by")
    )
