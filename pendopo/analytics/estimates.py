"""Approximate queries using sketches that stay small as the lake grows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    percentile_approx,
    struct,
    trunc,
)

from pendopo.analytics.attendance import INVITATION_KEY
from pendopo.functions.parsing import parse_iso_time
from pendopo.functions.text import blank_as_null, comparable, lower_trimmed
from pendopo.layers.current import PERSON_KEY, with_arrival_time, with_person_key
from pendopo.layers.silver import typed_measures
from pendopo.operators.projection import parse_and_drop_nulls
from pendopo.operators.sketches import (
    build_bloom_filter,
    frequent_values,
    with_membership,
)
from pendopo.schemas import MEASURES

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_REGISTER_BITS = 14
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def daily_person_sketches(guest_rows: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of distinct guests per arrival date."""
    # Prefix the name length so that different (name, address) pairs cannot produce the same key.
    person_key = concat_ws("|", length("nama"), *PERSON_KEY)
    return (
        with_person_key(with_arrival_time(guest_rows))
        .groupBy(col("created_at").cast("date").alias("day"))
        .agg(hll_sketch_agg(person_key, _REGISTER_BITS).alias("sketch"))
    )


def estimate_distinct_persons(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct guests per day, per month and overall by merging the daily sketches."""
    level = lit(["day", "month", "all"])[grouping("day") + grouping("month")]
    return (
        daily_sketches.withColumn("month", trunc("day", "month"))
        .rollup("month", "day")
        .agg(level.alias("level"), hll_union_agg("sketch").alias("sketch"))
        .select(
            "level",
            coalesce("day", "month").alias("period_start"),
            hll_sketch_estimate("sketch").alias("persons"),
        )
    )


def weather_quantiles(bronze: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Compute approximate quantiles of each measure per province and month, over all readings."""
    month = trunc(col("local_datetime").cast("date"), "month")
    agg_exprs = [
        struct(
            count(name).alias("readings"),
            percentile_approx(
                col(name).cast("double"), list(QUANTILES.values()), int(1 / rank_error)
            ).alias("quantiles"),
        ).alias(name)
        for name in MEASURES
    ]
    quantiles = col("summary.quantiles")
    return (
        parse_and_drop_nulls(
            bronze, {"local_datetime": parse_iso_time("local_datetime")}
        )
        .withColumns(typed_measures())
        .groupBy(
            lower_trimmed("provinsi").alias("provinsi"), month.alias("month_start")
        )
        .agg(*agg_exprs)
        .unpivot(["provinsi", "month_start"], list(MEASURES), "measure", "summary")
        .filter(col("summary.readings") > 0)
        .select(
            "provinsi",
            "month_start",
            "measure",
            "summary.readings",
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def frequent_addresses(guest_rows: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the addresses that account for at least `min_share` of all guests."""
    with_address = parse_and_drop_nulls(guest_rows, {"alamat": comparable("alamat")})
    return frequent_values(with_address, "alamat", min_share)


def _codes(raw_rows: DataFrame) -> DataFrame:
    return raw_rows.select(
        "book_id", blank_as_null("kode_undangan").alias("kode_undangan")
    ).dropna()


def build_invitation_bloom_filter(invitation_rows: DataFrame) -> DataFrame:
    """Build a Bloom filter of every workbook's invitation codes."""
    return build_bloom_filter(_codes(invitation_rows), INVITATION_KEY)


def probe_invitation_codes(guest_rows: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Check each distinct invitation code presented by guests against the Bloom filter.

    `maybe_invited` can have false positives but never false negatives.
    """
    return with_membership(
        _codes(guest_rows).distinct(), INVITATION_KEY, bloom_filter, "maybe_invited"
    )
