"""Integrity audits for ingestion cursors, surrogate keys and joins."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    trim,
    when,
)

from pendopo.layers import silver
from pendopo.operators.joins import lookup_join
from pendopo.operators.projection import with_costly_columns
from pendopo.schemas import RAW_VILLAGE_KEY, VILLAGE_KEY
from pendopo.sources.scratch import materialize


def audit_landing(
    landed_by_sheet: Mapping[str, DataFrame], cursors_df: DataFrame
) -> DataFrame:
    """Report replayed rows, missing rows and cursor state for each workbook and sheet.

    `landed_by_sheet` maps each sheet name to its landed rows.
    """
    deliveries_df = reduce(
        DataFrame.union,
        [
            df.select("book_id", lit(sheet).alias("sheet"), "row_no", "landed_at")
            for sheet, df in landed_by_sheet.items()
        ],
    )
    row_stats_df = deliveries_df.groupBy("book_id", "sheet", "row_no").agg(
        count("*").alias("deliveries"), F.max("landed_at").alias("landed_at")
    )
    expected_rows = greatest(F.max("row_no"), lit(0))
    sheet_stats_df = row_stats_df.groupBy("book_id", "sheet").agg(
        F.sum("deliveries").alias("landed_rows"),
        F.sum(col("deliveries") - 1).alias("replayed_rows"),
        F.max("row_no").alias("highest_row"),
        (expected_rows - count_if(col("row_no") >= 1)).alias("missing_rows"),
        F.max("landed_at").alias("last_landed_at"),
    )
    metric_cols = [
        "landed_rows",
        "replayed_rows",
        "highest_row",
        "missing_rows",
        "last_row",
    ]
    cursor = col("last_row")
    highest_row = col("highest_row")
    cursor_state = (
        when(cursor < highest_row, "behind")
        .when(cursor > highest_row, "ahead")
        .otherwise("level")
    )
    return (
        sheet_stats_df.join(cursors_df, ["book_id", "sheet"], "full")
        .fillna(0, metric_cols)
        .select(
            "book_id",
            "sheet",
            *metric_cols,
            cursor_state.alias("cursor_state"),
            "last_landed_at"
        )
    )


def audit_location_keys(bronze_df: DataFrame) -> DataFrame:
    """Count the villages, raw spellings and alternate IDs for each location ID.

    `twin_ids` counts other IDs for the same cleaned regency. A self-join at ID level would be
    quadratic in a regency's spellings, so IDs are grouped by their set of regencies and only the
    groups are joined. Each set is small: its members are the possible splits of one concatenated
    string into province and regency.
    """
    non_null_df = bronze_df.dropna(subset=["provinsi", "kotkab"])
    spelling_counts_df = non_null_df.groupBy(*RAW_VILLAGE_KEY).count()
    cleaned_df = with_costly_columns(
        spelling_counts_df,
        {
            "lokasi_id": silver.location_id(),
            "raw_pair": struct("provinsi", "kotkab"),
            **silver.clean_village_columns(),
        },
    )
    id_stats_df = materialize(
        cleaned_df.groupBy("lokasi_id").agg(
            F.sum("count").alias("row_count"),
            count_distinct(struct(*VILLAGE_KEY)).alias("villages"),
            size(collect_set("raw_pair")).cast("bigint").alias("raw_pairs"),
            sort_array(collect_set(struct("provinsi", "kabupaten"))).alias("regencies"),
        )
    )
    groups_df = (
        id_stats_df.groupBy("regencies")
        .count()
        .withColumn("regency", explode("regencies"))
    )
    overlaps_df = (
        groups_df.drop("count")
        .join(groups_df.withColumnRenamed("regencies", "other_class"), "regency")
        .select("regencies", "other_class", "count")
        .distinct()
    )
    alternate_id_counts_df = overlaps_df.groupBy("regencies").agg(
        (F.sum("count") - 1).alias("twin_ids")
    )
    return lookup_join(id_stats_df, alternate_id_counts_df, ["regencies"]).drop(
        "regencies"
    )


def audit_join_fanout(invitations_df: DataFrame, guests_df: DataFrame) -> DataFrame:
    """Return invitation codes that produce multiple joined rows in the attendance fact."""
    join_key = trim("kode_undangan").alias("kode_undangan")
    combined_df = invitations_df.select(
        join_key, lit(True).alias("is_invitation")
    ).union(guests_df.select(join_key, lit(False)))
    invitation_count = col("invitations")
    guest_count = col("guests")
    pair_count = col("pairs")
    return (
        combined_df.dropna()
        .groupBy("kode_undangan")
        .agg(
            count_if("is_invitation").alias("invitations"),
            count_if(~col("is_invitation")).alias("guests"),
        )
        .withColumn("pairs", invitation_count * guest_count)
        .filter(pair_count > 1)
        .withColumns(
            {
                "extra_invitations": pair_count - invitation_count,
                "extra_guests": pair_count - guest_count,
            }
        )
    )
