"""Temporal and spatial clustering of forecast rain."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, when

from pendopo.analytics.weather import is_rainy, local_date
from pendopo.functions.keys import row_key
from pendopo.functions.parsing import parse_double
from pendopo.layers.current import current_forecasts
from pendopo.layers.silver import clean_village_columns
from pendopo.operators.components import with_component, with_first_member
from pendopo.operators.projection import with_costly_columns
from pendopo.operators.proximity import links_within
from pendopo.operators.timeline import merge_spans
from pendopo.schemas import RAW_VILLAGE_KEY, SLOT_LENGTH, VILLAGE_KEY
from pendopo.sources.scratch import materialize


def rain_spells(forecasts: DataFrame, max_gap: timedelta = SLOT_LENGTH) -> DataFrame:
    """Merge each village's rainy slots into spells, splitting where slots are over `max_gap` apart."""
    aggregations = {
        "slots": F.sum,
        "total_precipitation": F.sum,
        "peak_precipitation": F.max,
    }
    rainy_slots = forecasts.filter(is_rainy()).select(
        *VILLAGE_KEY,
        col("local_datetime").alias("first_slot"),
        col("local_datetime").alias("last_slot"),
        lit(1).alias("slots"),
        col("precipitation").alias("total_precipitation"),
        col("precipitation").alias("peak_precipitation"),
    )
    return merge_spans(
        rainy_slots, VILLAGE_KEY, "first_slot", "last_slot", max_gap, aggregations
    )


def village_positions(bronze: DataFrame) -> DataFrame:
    """Return the minimum valid longitude and latitude reported for each village."""

    def min_valid_coordinate(column: str, limit: int) -> Column:
        return F.min(when(F.abs(column) <= limit, col(column))).alias(column)

    raw_positions = bronze.select(*RAW_VILLAGE_KEY, "lon", "lat").distinct()
    coordinates = {"longitude": parse_double("lon"), "latitude": parse_double("lat")}
    return (
        with_costly_columns(raw_positions, {**clean_village_columns(), **coordinates})
        .groupBy(*VILLAGE_KEY)
        .agg(
            min_valid_coordinate("longitude", 180), min_valid_coordinate("latitude", 90)
        )
    )


def rain_areas(
    bronze: DataFrame, min_precipitation_mm: float = 5, distance_km: float = 10
) -> DataFrame:
    """Assign each rainy village and date to an area: a connected component of nearby rainy villages."""
    rainy_village_days = (
        current_forecasts(bronze)
        .filter(col("precipitation") >= min_precipitation_mm)
        .select(local_date(), *VILLAGE_KEY)
        .distinct()
    )
    points = materialize(
        rainy_village_days.join(
            village_positions(bronze), list(VILLAGE_KEY), "left"
        ).withColumns(
            {
                "node": row_key("date_key", *VILLAGE_KEY),
                "name": concat_ws("|", *VILLAGE_KEY),
            }
        )
    )
    members = with_component(points, links_within(points, "date_key", distance_km))
    return with_first_member(members, ["name"]).select(
        "date_key",
        *VILLAGE_KEY,
        col("first.name").alias("area_name"),
        col("size").alias("area_size"),
    )
