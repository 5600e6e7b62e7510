"""Predict a guest's gift amount to impute missing or unparseable values.

The log amount is modelled as a linear function of the guest's features, plus the mean residuals
for the person and the reception. Effects based on few gifts are shrunk towards zero.
"""

import math
from functools import partial

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, hour, lit, log, xxhash64, zeroifnull

from pendopo.concurrency import run_concurrently
from pendopo.functions.text import comparable
from pendopo.layers.current import PERSON_KEY, latest_deliveries
from pendopo.layers.silver import clean_guests
from pendopo.models.features import (
    to_feature_vector,
    to_indicator_array,
    is_female,
    person_feature_flags,
)
from pendopo.operators.joins import lookup_join
from pendopo.sources.files import read_parquet, write_parquet

# Smaller amounts come from misparsed formats, such as `50.000`, and are excluded from training.
MIN_VALID_GIFT = 1_000

# Prior gift amount, predicted when there is no training data.
_CUSTOMARY_GIFT = 50_000
_EVENING_START_HOUR = 17

# Shrinkage strength per grouping key, as a number of zero-residual pseudo-observations.
_SHRINKAGE = {"person": 2, "book_id": 20}


def _feature_flags() -> list:
    return [
        *person_feature_flags(),
        is_female("pihak"),
        hour("created_at") >= _EVENING_START_HOUR,
    ]


def examples(guest_rows: DataFrame) -> DataFrame:
    """Return `nominal`, `traits` and `person` for each sheet row with a valid timestamp."""
    name, address = map(comparable, PERSON_KEY)
    guests = clean_guests(latest_deliveries(guest_rows)).dropna(subset=["created_at"])
    return guests.select(
        "book_id",
        "row_no",
        "created_at",
        "nominal",
        to_indicator_array(_feature_flags()).alias("traits"),
        xxhash64(name, address).alias("person"),
    )


def train(rows: DataFrame, path: str) -> None:
    """Fit on rows with a valid amount and save the model. The regression needs a single pass."""
    spark = rows.sparkSession
    labelled = rows.filter(col("nominal") >= MIN_VALID_GIFT).select(
        to_feature_vector("traits"), log("nominal").alias("label"), *_SHRINKAGE
    )
    # Two pseudo-observations around the prior amount keep the fit defined on empty training data.
    prior = spark.range(2, numPartitions=1).select(
        to_feature_vector(lit([0.0] * len(_feature_flags()))),
        (math.log(_CUSTOMARY_GIFT) + col("id") - 0.5).alias("label"),
    )
    regression = LinearRegression(solver="normal", regParam=0.001)
    model = regression.fit(labelled.select("features", "label").union(prior))
    predictions = model.transform(labelled)

    def save_effect(key: str) -> None:
        effect = F.sum(col("label") - col("prediction")) / (
            count("*") + _SHRINKAGE[key]
        )
        write_parquet(
            predictions.groupBy(key).agg(effect.alias("effect")), f"{path}/{key}"
        )

    run_concurrently(
        spark,
        partial(model.write().overwrite().save, f"{path}/regression"),
        *[partial(save_effect, key) for key in _SHRINKAGE],
    )


def score(rows: DataFrame, path: str) -> DataFrame:
    """Add `predicted_nominal`."""
    model = LinearRegressionModel.load(f"{path}/regression")
    scored = model.transform(rows.select("*", to_feature_vector("traits"))).drop(
        "features"
    )
    for key in _SHRINKAGE:
        schema = {key: "bigint", "effect": "double"}
        effects = read_parquet(rows.sparkSession, f"{path}/{key}", schema)
        adjusted = col("prediction") + zeroifnull("effect")
        scored = (
            lookup_join(scored, effects, [key])
            .withColumn("prediction", adjusted)
            .drop("effect")
        )
    return scored.select(*rows.columns, exp("prediction").alias("predicted_nominal"))
