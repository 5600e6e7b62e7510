"""Detect gaps in the time coverage of polled forecasts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead

from pendopo.functions.numbers import integer_divide
from pendopo.layers.current import slot_forecasts
from pendopo.operators.timeline import merge_spans
from pendopo.schemas import SLOT_LENGTH, VILLAGE_KEY


def find_forecast_gaps(
    bronze_df: DataFrame, slot_length: timedelta = SLOT_LENGTH
) -> DataFrame:
    """Return the gaps between each village's consecutive slots, with missing slot counts."""
    slot = col("local_datetime")
    slots_df = slot_forecasts(bronze_df).select(
        *VILLAGE_KEY, slot.alias("first"), slot.alias("last")
    )
    coverage_df = merge_spans(
        slots_df, VILLAGE_KEY, "first", "last", slot_length, combine={}
    )
    next_span_start = lead("first").over(
        Window.partitionBy(*VILLAGE_KEY).orderBy("first")
    )
    gap_seconds = (col("slot_after") - col("slot_before")).cast("bigint")
    return (
        coverage_df.select(*VILLAGE_KEY, "last", next_span_start)
        .toDF(*VILLAGE_KEY, "slot_before", "slot_after")
        .dropna(subset=["slot_after"])
        .withColumn(
            "missing_slots",
            integer_divide(gap_seconds - 1, int(slot_length.total_seconds())),
        )
    )
