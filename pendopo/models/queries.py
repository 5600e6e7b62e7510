"""End-to-end model runs over a directory of input tables: train, save, and score every row.

Rows on or after `holdout_from` are excluded from training, so their scores measure out-of-sample
performance. The model is saved in `folder` if given, otherwise in scratch storage that lasts until
the application ends.
"""

from datetime import date
from types import ModuleType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from pendopo.defaults import HOLDOUT_FROM
from pendopo.layers.current import current_forecasts
from pendopo.models import arrival_load, attendance, climate, condition, gift_amount
from pendopo.schemas import SLOT_KEY
from pendopo.sources.inputs import Inputs
from pendopo.sources.scratch import materialize, resolve_output_path


def _backtest(
    model: ModuleType, examples: DataFrame, is_holdout: Column, path: str
) -> DataFrame:
    rows = materialize(examples.withColumn("is_holdout", is_holdout))
    model.train(rows.filter(~col("is_holdout")), path)
    return model.score(rows, path)


def _on_or_after(time: str, day: date) -> Column:
    return col(time).cast("date") >= day


def attendance_model(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    holdout_from: date = HOLDOUT_FROM,
) -> DataFrame:
    """Predict each invitation's attendance probability, to plan seating and catering."""
    inputs = Inputs(spark, data_dir)
    examples = attendance.examples(
        inputs.invitation_rows, inputs.guest_rows, inputs.receptions
    )
    path = resolve_output_path(spark, folder, "attendance_model")
    scored = _backtest(
        attendance, examples, _on_or_after("held_on", holdout_from), path
    )
    return scored.select(
        "book_id", "kode_undangan", "is_holdout", "attended", "probability"
    )


def gift_amount_model(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    holdout_from: date = HOLDOUT_FROM,
) -> DataFrame:
    """Predict each guest's gift amount, including where it is missing or unparseable."""
    examples = gift_amount.examples(Inputs(spark, data_dir).guest_rows)
    path = resolve_output_path(spark, folder, "gift_amount_model")
    scored = _backtest(
        gift_amount, examples, _on_or_after("created_at", holdout_from), path
    )
    return scored.select(
        "book_id", "row_no", "is_holdout", "nominal", "predicted_nominal"
    )


def condition_model(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    holdout_from: date = HOLDOUT_FROM,
) -> DataFrame:
    """Predict each slot's weather condition from its measures, including unlabelled slots."""
    examples = condition.examples(
        current_forecasts(Inputs(spark, data_dir).forecast_rows)
    )
    path = resolve_output_path(spark, folder, "condition_model")
    scored = _backtest(
        condition, examples, _on_or_after("local_datetime", holdout_from), path
    )
    return scored.select(*SLOT_KEY, "is_holdout", "label", "predicted_label")


def arrival_load_forecast(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    holdout_from: date = HOLDOUT_FROM,
) -> DataFrame:
    """Forecast each reception's hourly arrivals, to plan staffing and serving times."""
    inputs = Inputs(spark, data_dir)
    examples = arrival_load.build_examples(
        inputs.receptions, inputs.invitation_rows, inputs.guest_rows
    )
    path = resolve_output_path(spark, folder, "arrival_load_model")
    scored = _backtest(
        arrival_load, examples, _on_or_after("held_on", holdout_from), path
    )
    return scored.select(
        "book_id", "jam", "is_holdout", "arrivals", "predicted_arrivals"
    )


def village_climate_clusters(
    spark: SparkSession, data_dir: str, folder: str | None = None, clusters: int = 4
) -> DataFrame:
    """Return each village's mean weather measures and its climate cluster."""
    forecasts = current_forecasts(Inputs(spark, data_dir).forecast_rows)
    profiles = materialize(climate.examples(forecasts))
    path = resolve_output_path(spark, folder, "climate_model")
    climate.train(profiles, path, clusters)
    return climate.score(profiles, path)
