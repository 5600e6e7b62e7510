"""Gift amount reports."""

from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    grouping,
    lit,
    trim,
    when,
    zeroifnull,
)

from pendopo.functions.parsing import parse_rupiah_amount, parse_integer
from pendopo.layers.current import latest_deliveries, with_arrival_time
from pendopo.layers.silver import clean_guests
from pendopo.operators.joins import lookup_join
from pendopo.operators.projection import with_costly_columns
from pendopo.operators.quantiles import exact_quantiles
from pendopo.operators.ranking import greatest_per_key, top_per_group
from pendopo.schemas import BRIDE_SIDE, GROOM_SIDE
from pendopo.sources.scratch import materialize

QUARTILES = {"q1": Fraction(1, 4), "median": Fraction(1, 2), "q3": Fraction(3, 4)}

# Maps each calendar rollup column to the finance fact column that it sums.
_ROLLUP_COLUMNS = {
    "total_amplop": "total_semua_amplop",
    "total_nominal": "total_semua_nominal",
    "nominal_laki": "total_nominal_laki",
    "nominal_perempuan": "total_nominal_perempuan",
}


def _gifts(guest_rows: DataFrame) -> DataFrame:
    return clean_guests(latest_deliveries(guest_rows)).filter(col("nominal") > 0)


def repair_amounts(guest_rows: DataFrame) -> DataFrame:
    """Return sheet rows whose amount, parsed as rupiah notation, differs from the silver value."""
    parsed_amounts = {
        "silver_amount": parse_integer("nominal"),
        "repaired_amount": parse_rupiah_amount("nominal"),
    }
    return (
        with_costly_columns(latest_deliveries(guest_rows), parsed_amounts)
        .filter(~col("silver_amount").eqNullSafe(col("repaired_amount")))
        .select(
            "book_id", "row_no", col("nominal").alias("raw_nominal"), *parsed_amounts
        )
    )


def corrected_totals(guest_rows: DataFrame) -> DataFrame:
    """Return daily gift totals as published in the finance fact table and after each fix.

    The three fixes are cumulative: keep only the latest delivery of each sheet row; keep only the
    last row per guest code, which supersedes earlier ones; and parse rupiah notation where present.
    """
    latest_rows = latest_deliveries(guest_rows)
    # Rows with a missing or placeholder code, such as `-`, each count as a separate guest.
    dedup_keys = {
        "code": trim("kode_tamu"),
        "own_row": when(col("kode_tamu").rlike(r"\w"), None).otherwise(col("row_no")),
    }
    deduped = greatest_per_key(
        latest_rows.withColumns(dedup_keys), ["book_id", *dedup_keys], ["row_no"]
    )

    def select_amounts(df: DataFrame, **amount_cols: Column) -> DataFrame:
        date_key = col("created_at").cast("date").alias("date_key")
        return (
            with_arrival_time(df)
            .withColumns(amount_cols)
            .select(date_key, *amount_cols)
        )

    silver_amount = parse_integer("nominal")
    repaired_amount = coalesce(parse_rupiah_amount("nominal"), silver_amount)
    stages = [
        select_amounts(guest_rows, published=silver_amount),
        select_amounts(latest_rows, without_replays=silver_amount),
        select_amounts(
            deduped, with_corrections=silver_amount, with_notation=repaired_amount
        ),
    ]
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), stages)
    totals = [zeroifnull(F.sum(name)).alias(name) for name in combined.columns[1:]]
    return combined.groupBy("date_key").agg(*totals)


def distribution(guest_rows: DataFrame) -> DataFrame:
    """Compute exact quartiles and count outliers above Q3 + 3 * IQR, per workbook and side."""
    keys = ["book_id", "side"]
    side = when(col("pihak").isin(GROOM_SIDE, BRIDE_SIDE), col("pihak")).otherwise(
        "other"
    )
    by_amount = _gifts(guest_rows).groupBy("book_id", side.alias("side"), "nominal")
    histogram = materialize(by_amount.count())
    quartiles = exact_quantiles(histogram, keys, "nominal", "count", QUARTILES)
    q3 = col("q3").cast("bigint")
    is_outlier = col("nominal") > q3 + 3 * (q3 - col("q1"))
    return (
        lookup_join(histogram, quartiles, keys, "inner")
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("gifts"),
            *[F.min(name).alias(name) for name in QUARTILES],
            F.max("nominal").alias("largest"),
            F.sum(when(is_outlier, col("count")).otherwise(0)).alias("outliers"),
        )
    )


def top_addresses(guest_rows: DataFrame, limit: int = 10) -> DataFrame:
    """Return each workbook's top addresses by gift amount, with their share of its total."""
    addresses = materialize(
        _gifts(guest_rows)
        .filter(col("alamat") != "")
        .groupBy("book_id", "alamat")
        .agg(count("*").alias("gifts"), F.sum("nominal").alias("total_nominal"))
    )
    totals = addresses.groupBy("book_id").agg(F.sum("total_nominal").alias("received"))
    sort_order = [desc("total_nominal"), asc("alamat")]
    top_ranked = top_per_group(addresses, ["book_id"], sort_order, limit)
    share = (col("total_nominal") / col("received")).alias("share")
    return top_ranked.join(totals, "book_id").select(
        "book_id", "place", "alamat", "gifts", "total_nominal", share
    )


def calendar_rollup(finance: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate the finance fact table by month, quarter, year, weekend flag and overall."""
    daily = calendar.join(finance.withColumn("has_fact", lit(True)), "date_key", "left")
    levels = {
        "month": ["year", "quarter", "month"],
        "quarter": ["year", "quarter"],
        "year": ["year"],
        "weekend": ["weekend_flag"],
    }
    group_cols = ["year", "quarter", "month", "weekend_flag"]
    level_labels = [
        when(grouping(keys[-1]) == 0, level) for level, keys in levels.items()
    ]
    # Left-joining from the calendar preserves the grand total row even if no fact rows match.
    return (
        daily.groupingSets([*levels.values(), []], *group_cols)
        .agg(
            coalesce(*level_labels, lit("all")).alias("level"),
            count("has_fact").alias("days"),
            *[F.sum(source).alias(name) for name, source in _ROLLUP_COLUMNS.items()],
        )
        .filter((col("days") > 0) | (col("level") == "all"))
        .select("level", *group_cols, "days", *_ROLLUP_COLUMNS)
    )
