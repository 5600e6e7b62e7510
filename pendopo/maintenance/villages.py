"""A village dimension with surrogate keys and audit timestamps that are stable across refreshes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, trim, when

from pendopo.functions.keys import digest
from pendopo.functions.text import is_blank
from pendopo.layers.current import has_village_key
from pendopo.layers.silver import clean_village_columns
from pendopo.operators.projection import with_costly_columns
from pendopo.schemas import (
    AUDIT_COLUMNS,
    LOCATION_FIELDS,
    TIME,
    VILLAGE_KEY,
    string_columns,
)
from pendopo.sources.tables import WeeklyTable

# Maps each village attribute to its bronze source column.
_ATTRIBUTES = {"longitude": "lon", "latitude": "lat", "timezone": "timezone"}
_KEY_COLUMNS = string_columns(["village_id", *VILLAGE_KEY])

# Store each attribute with its last-seen time so late-arriving loads can't overwrite a correction.
_STORED_SCHEMA = {
    **_KEY_COLUMNS,
    **dict.fromkeys(_ATTRIBUTES, f"struct<seen_at {TIME}, value string>"),
    **AUDIT_COLUMNS,
}


class VillageDimension:
    """A dimension table with one row per village, including first-seen and last-seen timestamps."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = WeeklyTable(
            spark, path, _STORED_SCHEMA, ["village_id"], "updated_at"
        )

    def exists(self) -> bool:
        return self._table.exists()

    def rebuild(self, bronze: DataFrame) -> None:
        """Overwrite the dimension with the villages in `bronze`."""
        self._table.replace(
            _aggregate_by_village(_extract_village_observations(bronze))
        )

    def merge(self, bronze: DataFrame) -> None:
        """Upsert the villages in `bronze`. Idempotent and order-independent."""
        self._table.upsert(_extract_village_observations(bronze), _aggregate_by_village)

    def read(self) -> DataFrame:
        """Return each village with the latest non-blank value of each attribute."""
        return self._table.read().withColumns(
            {name: col(name)["value"] for name in _ATTRIBUTES}
        )


def _extract_village_observations(bronze: DataFrame) -> DataFrame:
    """Return one row per raw location variant in the stored schema, aggregating before cleaning."""
    raw_locations = (
        bronze.filter(has_village_key())
        .groupBy(*LOCATION_FIELDS)
        .agg(
            F.min("ingested_at").alias("created_at"),
            F.max("ingested_at").alias("updated_at"),
        )
    )

    def to_timestamped_value(source: str) -> Column:
        observation = struct(
            col("updated_at").alias("seen_at"), trim(source).alias("value")
        )
        return when(~is_blank(source), observation)

    cleaned = {
        **clean_village_columns(),
        **{name: to_timestamped_value(source) for name, source in _ATTRIBUTES.items()},
    }
    villages = with_costly_columns(raw_locations, cleaned)
    return villages.withColumn(
        "village_id", digest(*VILLAGE_KEY, separator="|")
    ).select(*_STORED_SCHEMA)


def _aggregate_by_village(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*_KEY_COLUMNS).agg(
        *[F.max(name).alias(name) for name in _ATTRIBUTES],
        F.min("created_at").alias("created_at"),
        F.max("updated_at").alias("updated_at"),
    )
