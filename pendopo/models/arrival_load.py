"""Predict a reception's hourly arrivals as its invitation count times each hour's arrival rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count_distinct,
    isnotnull,
    lit,
    try_divide,
    when,
)

from pendopo.analytics.arrivals import arrival_curve, explode_hours
from pendopo.layers.current import arrivals
from pendopo.sources.files import read_parquet, write_parquet

_MODEL_SCHEMA = {"jam": "int", "per_invitation": "double", "per_reception": "double"}


def build_examples(
    receptions: DataFrame, invitation_rows: DataFrame, guest_rows: DataFrame
) -> DataFrame:
    """Return 24 hourly rows per dated reception, with `invitations` and any observed `arrivals`."""
    invitation_counts = invitation_rows.groupBy("book_id").agg(
        count_distinct("row_no").alias("invitations")
    )
    hourly_arrivals = arrival_curve(arrivals(guest_rows)).select(
        "book_id", col("date_key").alias("held_on"), "jam", "arrivals"
    )
    return (
        receptions.select("book_id", "held_on")
        .dropna()
        .join(invitation_counts, "book_id", "left")
        .select("*", explode_hours())
        .join(hourly_arrivals, ["book_id", "held_on", "jam"], "left")
    )


def train(rows: DataFrame, path: str) -> None:
    """Save hourly Poisson rates per invitation, and fallback means for unknown invitation counts."""
    arrivals_with_invitations = when(isnotnull("invitations"), col("arrivals"))
    rates = (
        rows.dropna(subset=["arrivals"])
        .groupBy("jam")
        .agg(
            try_divide(F.sum(arrivals_with_invitations), F.sum("invitations")).alias(
                "per_invitation"
            ),
            avg("arrivals").alias("per_reception"),
        )
    )
    write_parquet(rates, path)


def score(rows: DataFrame, path: str) -> DataFrame:
    """Add `predicted_arrivals`."""
    # Safe to broadcast: the rate table has at most 24 rows.
    rates = broadcast(read_parquet(rows.sparkSession, path, _MODEL_SCHEMA))
    invitation_estimate = col("invitations") * col("per_invitation")
    prediction = coalesce(invitation_estimate, "per_reception", lit(0.0)).alias(
        "predicted_arrivals"
    )
    return rows.join(rates, "jam", "left").select(*rows.columns, prediction)
