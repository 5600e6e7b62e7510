"""Deduplicate to the current state: the latest record per sheet row and per forecast slot.

Silver keeps every replay and revision. Reports that must avoid double counting start from here.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, trim

from pendopo.functions.parsing import parse_iso_time, parse_sheet_time
from pendopo.functions.text import blank_as_null, comparable
from pendopo.layers.silver import typed_measures, clean_village_columns
from pendopo.operators.joins import lookup_join
from pendopo.operators.portions import (
    repartition_by_key,
    repartition_by_size,
    split_oversized_keys,
    spread,
    tasks_for,
)
from pendopo.operators.projection import parse_and_drop_nulls
from pendopo.operators.ranking import greatest_per_key
from pendopo.schemas import (
    FORECAST_VALUES,
    RAW_VILLAGE_KEY,
    SHEET_ROW_KEY,
    SLOT_KEY,
    VILLAGE_KEY,
)
from pendopo.sources.scratch import materialize

PERSON_KEY = ("nama", "alamat")

# A window sorts by its partition keys, which is fastest with the highest-cardinality keys first.
SLOT_SORT_KEY = SLOT_KEY[::-1]

# Up to this many tasks, the data fits in memory regardless of skew, so skew detection is skipped.
_SMALL_TASK_COUNT = 4


def latest_deliveries(landed: DataFrame) -> DataFrame:
    """Return the latest record for each sheet row by `landed_at`."""
    return greatest_per_key(landed, list(SHEET_ROW_KEY), ["landed_at"])


def with_arrival_time(guest_rows: DataFrame) -> DataFrame:
    """Parse `created_at` as a timestamp, dropping raw guest rows where parsing fails."""
    return parse_and_drop_nulls(
        guest_rows, {"created_at": parse_sheet_time("created_at")}
    )


def arrivals(guest_rows: DataFrame) -> DataFrame:
    """Return one arrival per sheet row whose latest record has a valid arrival time."""
    return with_arrival_time(latest_deliveries(guest_rows)).select(
        *SHEET_ROW_KEY, "created_at"
    )


def with_person_key(rows: DataFrame) -> DataFrame:
    """Normalize name and address for matching, dropping rows where either is blank."""
    return parse_and_drop_nulls(rows, {name: comparable(name) for name in PERSON_KEY})


def with_known_code(guest_rows: DataFrame, invitation_rows: DataFrame) -> DataFrame:
    """Add `code_is_known`: whether the guest's code matches an invitation in the same workbook."""
    code = blank_as_null("kode_undangan")
    issued_codes_df = (
        invitation_rows.select("book_id", code.alias("_code")).dropna().distinct()
    )
    # Salt the many null join keys to avoid skew. No trimmed code can match the leading space.
    salted_df = guest_rows.withColumn(
        "_code", coalesce(code, concat(lit(" "), "row_no"))
    )
    joined_df = lookup_join(
        salted_df,
        issued_codes_df.withColumn("code_is_known", lit(True)),
        ["book_id", "_code"],
    )
    return joined_df.drop("_code").fillna({"code_is_known": False})


def has_village_key() -> Column:
    """Build a filter requiring all four bronze village key columns to be non-null and non-blank."""
    return reduce(operator.and_, [trim(col) != "" for col in RAW_VILLAGE_KEY])


def slot_forecasts(bronze: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Return typed bronze readings with a village key and a valid local time. Supports streaming."""
    keyed_df = bronze.filter(has_village_key())
    valid_df = parse_and_drop_nulls(
        keyed_df, {"local_datetime": parse_iso_time("local_datetime")}
    )
    typed_df = valid_df.withColumns({**clean_village_columns(), **typed_measures()})
    return typed_df.select(*SLOT_KEY, *FORECAST_VALUES, "ingested_at", *keep)


def newest_per_slot(forecasts: DataFrame) -> DataFrame:
    """Keep the last ingested forecast per slot. The greatest values break ties deterministically."""
    return greatest_per_key(forecasts, SLOT_SORT_KEY, ["ingested_at", *FORECAST_VALUES])


def current_forecasts(bronze: DataFrame) -> DataFrame:
    """Return the latest forecast per village and local time. Scans `bronze` more than once.

    Ranking sorts each whole partition, and compressed size is a poor estimate of that work. So
    the data is partitioned by village, with the partition count based on row count; downstream
    per-village operations reuse that partitioning. Skewed villages are deduplicated first, with
    their ingestion batches spread over the same number of partitions. Any that are still
    oversized are then partitioned by village and day.
    """
    num_partitions = tasks_for(bronze)
    if num_partitions <= _SMALL_TASK_COUNT:
        return newest_per_slot(_partition_by_village_day(slot_forecasts(bronze)))

    village_hash = F.hash(*clean_village_columns().values())
    non_skewed_df, skewed_df = split_oversized_keys(
        bronze.withColumn("_village", village_hash), ["_village"]
    )
    forecasts_df = slot_forecasts(non_skewed_df)
    oversized_df = None
    if skewed_df is not None:
        repartitioned_df = spread(
            slot_forecasts(skewed_df), [*SLOT_KEY, "ingested_at"], num_partitions
        )
        deduplicated_df = materialize(newest_per_slot(repartitioned_df))
        within_limit_df, oversized_df = split_oversized_keys(
            deduplicated_df, VILLAGE_KEY
        )
        forecasts_df = forecasts_df.unionByName(within_limit_df)
    latest_df = newest_per_slot(
        repartition_by_key(forecasts_df, VILLAGE_KEY, num_partitions)
    )
    return (
        latest_df
        if oversized_df is None
        else latest_df.unionByName(_partition_by_village_day(oversized_df))
    )


def _partition_by_village_day(forecasts: DataFrame) -> DataFrame:
    """Repartition by size, clustering by village and day for compression. May split a single slot."""
    return repartition_by_size(
        forecasts, *VILLAGE_KEY, F.col("local_datetime").cast("date")
    )
