"""Reconcile stored gold facts against silver data and the calendar dimension."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from pendopo.layers import gold
from pendopo.sources.lake import Lake


def reconcile_facts(stored_lake: Lake, current_lake: Lake) -> DataFrame:
    """Recompute reception facts from `current_lake` silver and diff against `stored_lake` gold.

    The silver datasets remain registered as views so that mismatches can be investigated.
    """
    guests_df = current_lake.spark.table(current_lake.register_view("silver_guests"))
    invitations_df = current_lake.spark.table(
        current_lake.register_view("silver_invitations")
    )
    marts = {
        "attendance": ("gold_attendance", gold.attendance(invitations_df, guests_df)),
        "finance": ("gold_gift_finance", gold.gift_finance(guests_df)),
        "hourly": ("gold_hourly_arrivals", gold.hourly_arrivals(guests_df)),
    }
    measure_dfs = [
        _unpivot_measures(fact_df).withColumns({"mart": lit(mart), "side": lit(side)})
        for mart, (dataset, restated_df) in marts.items()
        for side, fact_df in (
            ("stored", stored_lake.read(dataset)),
            ("restated", restated_df),
        )
    ]
    value_by_side = {
        side: F.max(when(col("side") == side, col("value")))
        for side in ("stored", "restated")
    }
    return (
        reduce(DataFrame.union, measure_dfs)
        .groupBy("mart", "date_key", "jam", "measure")
        .agg(*[value.alias(side) for side, value in value_by_side.items()])
        .filter(~col("stored").eqNullSafe(col("restated")))
    )


def _unpivot_measures(fact_df: DataFrame) -> DataFrame:
    """Unpivot the bigint columns into one row per fact key and measure."""
    measure_cols = [name for name, dtype in fact_df.dtypes if dtype == "bigint"]
    keyed_df = (
        fact_df
        if "jam" in fact_df.columns
        else fact_df.withColumn("jam", lit(None).cast("int"))
    )
    return keyed_df.unpivot(["date_key", "jam"], measure_cols, "measure", "value")


def find_dates_outside_calendar(
    fact_dfs: Mapping[str, DataFrame], calendar_df: DataFrame
) -> DataFrame:
    """Return each fact's dates that are missing from the calendar and therefore from dashboards."""
    date_dfs = [
        df.select(lit(name).alias("fact"), "date_key") for name, df in fact_dfs.items()
    ]
    return (
        reduce(DataFrame.union, date_dfs)
        .groupBy("fact", "date_key")
        .agg(count("*").alias("fact_rows"))
        .join(calendar_df, "date_key", "left_anti")
        .select("fact", "date_key", "fact_rows")
    )
