"""Cluster villages by climate using k-means on standardised mean weather measures."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, struct

from pendopo.concurrency import run_concurrently
from pendopo.models.features import to_feature_vector
from pendopo.schemas import MEASURES, VILLAGE_KEY
from pendopo.sources.files import read_parquet, store
from pendopo.sources.scratch import cached

PROFILE_COLUMNS = tuple(f"mean_{name}" for name in MEASURES)

_SCALING_SCHEMA = {
    "villages": "bigint",
    **dict.fromkeys(PROFILE_COLUMNS, "struct<mean double, spread double>"),
}
_VILLAGES_PER_TASK = 500_000

# A relative standard deviation this small is rounding noise, so the measure is treated as constant.
_EPSILON = 1e-12


def examples(forecasts: DataFrame) -> DataFrame:
    """Return the mean of each measure per village, dropping villages that lack any of the four."""
    means = [
        avg(measure).alias(name) for measure, name in zip(MEASURES, PROFILE_COLUMNS)
    ]
    return (
        forecasts.groupBy(*VILLAGE_KEY).agg(*means).dropna(subset=list(PROFILE_COLUMNS))
    )


def _non_constant_measures(scaling: Row) -> dict[str, Row]:
    """Return the mean and standard deviation of each measure that varies across villages."""
    moments = (
        {name: scaling[name] for name in PROFILE_COLUMNS} if scaling.villages else {}
    )
    return {
        name: stats
        for name, stats in moments.items()
        if stats.spread > _EPSILON * abs(stats.mean)
    }


def _standardised_features(scaling: Row) -> Column:
    scaled = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in _non_constant_measures(scaling).items()
    ]
    return to_feature_vector(array(*scaled))


def train(
    profiles: DataFrame, path: str, num_clusters: int = 4, num_restarts: int = 4
) -> None:
    """Save the scaling statistics and the lowest-cost k-means model from several seeded runs."""
    moments = [
        struct(avg(name).alias("mean"), stddev_pop(name).alias("spread")).alias(name)
        for name in PROFILE_COLUMNS
    ]
    summary = profiles.agg(count("*").alias("villages"), *moments)
    scaling = store(summary, f"{path}/scaling").first()
    if not _non_constant_measures(scaling):
        return
    # Initialisation samples each partition in order, so make partitioning and row order deterministic.
    num_partitions = 2 + scaling.villages // _VILLAGES_PER_TASK
    partitioned = profiles.repartition(
        num_partitions, *VILLAGE_KEY
    ).sortWithinPartitions(*VILLAGE_KEY)
    with cached(partitioned.select(_standardised_features(scaling))) as features:
        estimators = [
            KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-3)
            for seed in range(num_restarts)
        ]
        models = run_concurrently(
            profiles.sparkSession,
            *[partial(kmeans.fit, features) for kmeans in estimators],
        )
    best_model = min(
        models,
        key=lambda model: round(model.summary.trainingCost / scaling.villages, 9),
    )
    best_model.write().overwrite().save(f"{path}/centres")


def score(profiles: DataFrame, path: str) -> DataFrame:
    """Add the `cluster` with the nearest centroid, or 0 if all training features were constant."""
    scaling = read_parquet(
        profiles.sparkSession, f"{path}/scaling", _SCALING_SCHEMA
    ).first()
    if not _non_constant_measures(scaling):
        return profiles.withColumn("cluster", lit(0))
    model = KMeansModel.load(f"{path}/centres").setPredictionCol("cluster")
    return model.transform(profiles.select("*", _standardised_features(scaling))).drop(
        "features"
    )
