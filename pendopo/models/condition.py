"""Predict a slot's weather condition as the most frequent label among slots with similar measures.

Features are split into quantile bins, which are combined into grids: one per feature, and one fine
and two coarser grids per feature pair. The model stores the most frequent label of each non-empty
cell. A slot's prediction comes from the highest-confidence cell that contains it. Conditions are
free text; labels are only counted and joined, so there is no limit on their cardinality.
"""

from itertools import combinations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    hour,
    lit,
    lower,
    struct,
    xxhash64,
)

from pendopo.functions.text import blank_as_null
from pendopo.operators.joins import lookup_join
from pendopo.operators.ranking import most_frequent
from pendopo.schemas import MEASURES, SLOT_KEY
from pendopo.sources.files import read_parquet, write_parquet

_FEATURES = (*MEASURES, "hour")
_BIN_COLUMNS = [f"{name}_bin" for name in _FEATURES]
_QUANTILES = 64

# Each grid is a pair of (bin columns, cell width in bins). The first grid has a single cell.
_GRIDS = [
    (bin_columns, width)
    for num_features, width in [(0, 1), (1, 1), (2, 1), (2, 2), (2, 4)]
    for bin_columns in combinations(_BIN_COLUMNS, num_features)
]

# Pseudocount added to the denominator so that sparse cells don't get high confidence.
_CONFIDENCE_SMOOTHING = 10

# Missing measures are filled with a value below all real ones, so they get their own bin.
_MISSING_SENTINEL = -1e6
_CELLS_SCHEMA = {"cell": "bigint", "predicted_label": "string", "sureness": "double"}


def examples(forecasts: DataFrame) -> DataFrame:
    """Return each slot with its measures and `label`, which is null if the condition is missing."""
    label = lower(blank_as_null("weather_desc")).alias("label")
    return forecasts.select(*SLOT_KEY, *MEASURES, label)


def train(rows: DataFrame, path: str) -> None:
    """Fit on all labelled rows and save the model."""
    labelled = _with_features(rows.dropna(subset=["label"]))
    bucketizer = _fit_bucketizer(labelled)
    bucketizer.write().overwrite().save(f"{path}/bins")
    label_counts = (
        bucketizer.transform(labelled)
        .select("label", _cells())
        .groupBy("cell", "label")
        .count()
    )
    cells = label_counts.groupBy("cell").agg(
        most_frequent("label", "count").alias("predicted_label"),
        (F.max("count") / (F.sum("count") + _CONFIDENCE_SMOOTHING)).alias("sureness"),
    )
    write_parquet(cells, f"{path}/cells")


def score(rows: DataFrame, path: str) -> DataFrame:
    """Add `predicted_label`, which is null only if there was no labelled training data."""
    binned = Bucketizer.load(f"{path}/bins").transform(_with_features(rows))
    cells = read_parquet(rows.sparkSession, f"{path}/cells", _CELLS_SCHEMA)
    most_confident_label = F.max(struct("sureness", "predicted_label"))[
        "predicted_label"
    ]
    predictions = (
        lookup_join(
            binned.select(*_BIN_COLUMNS).distinct().select("*", _cells()),
            cells,
            ["cell"],
            "inner",
        )
        .groupBy(*_BIN_COLUMNS)
        .agg(most_confident_label.alias("predicted_label"))
    )
    return lookup_join(binned, predictions, _BIN_COLUMNS).select(
        *rows.columns, "predicted_label"
    )


def _with_features(rows: DataFrame) -> DataFrame:
    values = {**{name: col(name) for name in MEASURES}, "hour": hour("local_datetime")}
    features = {f"{name}_value": value.cast("double") for name, value in values.items()}
    return rows.withColumns(features).fillna(_MISSING_SENTINEL, list(features))


def _fit_bucketizer(rows: DataFrame) -> Bucketizer:
    input_columns = [f"{name}_value" for name in _FEATURES]
    probabilities = [n / _QUANTILES for n in range(1, _QUANTILES)]
    fixed_splits = {-float("inf"), _MISSING_SENTINEL + 1, float("inf")}
    splits = [
        sorted(fixed_splits.union(quantiles))
        for quantiles in rows.approxQuantile(input_columns, probabilities, 0.001)
    ]
    return Bucketizer(
        splitsArray=splits, inputCols=input_columns, outputCols=_BIN_COLUMNS
    )


def _cells() -> Column:
    """Explode each row into one row per grid, with a hash identifying its cell in that grid."""
    cell_ids = [
        xxhash64(lit(grid_index), *[floor(col(name) / width) for name in bin_columns])
        for grid_index, (bin_columns, width) in enumerate(_GRIDS)
    ]
    return explode(array(*cell_ids)).alias("cell")
