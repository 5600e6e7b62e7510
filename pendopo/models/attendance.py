"""Predict attendance probability using logistic regression on invitee, venue and date features."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower

from pendopo.analytics.attendance import (
    INVITATION_KEY,
    current_invitations,
    with_attendance_status,
)
from pendopo.analytics.venues import clean_venues
from pendopo.functions.clock import weekend_flag
from pendopo.functions.text import blank_as_null
from pendopo.models.features import (
    to_feature_vector,
    to_indicator_array,
    is_female,
    person_feature_flags,
)
from pendopo.operators.joins import lookup_join
from pendopo.sources.scratch import materialize


def _feature_flags() -> list:
    return [
        *person_feature_flags(),
        is_female("jenis_kelamin"),
        lower("alamat").contains(blank_as_null("desa")),
        weekend_flag("held_on") == "Weekend",
    ]


def examples(
    invitation_rows: DataFrame, guest_rows: DataFrame, receptions: DataFrame
) -> DataFrame:
    """Return invitations with their features (`traits`) and label (`attended`).

    Only includes receptions that have a date and at least one guest.
    """
    books_with_guests = guest_rows.select("book_id").distinct()
    held_receptions = (
        clean_venues(receptions)
        .dropna(subset=["held_on"])
        .join(books_with_guests, "book_id", "left_semi")
    )
    invitations = with_attendance_status(
        current_invitations(invitation_rows), guest_rows
    )
    return lookup_join(invitations, held_receptions, ["book_id"], "inner").select(
        *INVITATION_KEY,
        "held_on",
        to_indicator_array(_feature_flags()).alias("traits"),
        (col("status") == "arrived").alias("attended"),
    )


def train(rows: DataFrame, path: str) -> None:
    """Fit on distinct feature and label combinations, weighted by row count, and save the model.

    This is equivalent to fitting on individual rows but scans them only once: eight binary features
    and a label give at most 512 combinations. One pseudo-observation per class keeps the fit defined
    when the training data is empty or has a single class.
    """
    classes = rows.sparkSession.range(2, numPartitions=1)
    prior = classes.select(lit([0.0] * len(_feature_flags())), col("id") == 1, lit(1))
    counts = rows.groupBy("traits", "attended").count().union(prior)
    # A fixed summation order makes the coefficients reproducible.
    sorted_counts = materialize(
        counts.repartition(1).sortWithinPartitions(*counts.columns)
    )
    training_data = sorted_counts.select(
        to_feature_vector("traits"),
        col("attended").cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(weightCol="count", regParam=0.001, tol=1e-4).fit(
        training_data
    )
    model.write().overwrite().save(path)


def score(rows: DataFrame, path: str) -> DataFrame:
    """Add the predicted attendance `probability`."""
    scored = LogisticRegressionModel.load(path).transform(
        rows.select("*", to_feature_vector("traits"))
    )
    return scored.select(
        *rows.columns, vector_to_array("probability")[1].alias("probability")
    )
