"""Tests that large forecast inputs are partitioned by row count, regardless of compression."""

import re
from collections import Counter
from datetime import timedelta

import pytest

from pendopo.analytics import duckdb_sql as analytics_sql
from pendopo.analytics import queries as analytics
from pendopo.analytics import rain
from pendopo.analytics.weather import village_daily_weather
from pendopo.defaults import RUN_TIME
from pendopo.layers import current
from pendopo.layers import duckdb_sql as layers_sql
from pendopo.maintenance import queries as maintenance
from pendopo.maintenance.forecasts import ForecastTable
from pendopo.models import climate
from pendopo.operators import portions
from pendopo.schemas import MEASURES, VILLAGE_KEY
from pendopo.sources import tables
from pendopo.sources.inputs import Inputs
from tests.support import (
    assert_same_rows,
    executed_plan,
    run_reference_sql,
    settings,
    write_tables,
)

ROWS_PER_TASK = 500

# A task that writes to more shuffle partitions than this buffers its rows in memory.
STREAMED_PARTITIONS = 200


def make_reading(village: int, minute: int, load: int) -> dict:
    """Build a synthetic reading. Paired loads tie on ingestion time and vary the village spelling."""
    seed = village + minute // 60 + load
    return {
        **dict.fromkeys(("provinsi", "kotkab", "kecamatan"), str(village % 3)),
        "desa": f" V{village} " if load % 2 else f"v{village}",
        "lon": str(110 + village / 20),
        "lat": "-7",
        "ingested_at": RUN_TIME + timedelta(seconds=load // 2),
        "local_datetime": str(RUN_TIME + timedelta(minutes=minute)),
        "t": str(seed % 31) if seed % 7 else None,
        "hu": str(seed % 97),
        "ws": str(seed % 5),
        "tp": str(seed % 11),
        "weather_desc": (None, "Cerah", "Hujan", "Berawan")[seed % 4],
    }


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory) -> str:
    """Write low-volume villages plus two hot keys: one with many loads, one with many slots."""
    rows = [
        make_reading(v, 180 * s, load)
        for v in range(200)
        for s in range(12)
        for load in range(4)
    ]
    rows += [
        make_reading(200, 180 * slot, load) for slot in range(2) for load in range(1000)
    ]
    rows += [make_reading(201, 20 * slot, 0) for slot in range(300)]
    rows += [rows[0], rows[1] | {"desa": None}, rows[2] | {"local_datetime": "soon"}]
    return write_tables(tmp_path_factory.mktemp("skewed"), forecast_rows=rows)


@pytest.fixture
def bronze(spark, skewed_dir):
    return Inputs(spark, skewed_dir).forecast_rows


@pytest.fixture(scope="module")
def even_dir(tmp_path_factory) -> str:
    """Write villages with equal slot counts, one of which is reloaded many times."""
    loads = {**dict.fromkeys(range(100), 3), 100: 50}
    rows = [
        make_reading(v, 180 * s, n)
        for v in loads
        for s in range(12)
        for n in range(loads[v])
    ]
    return write_tables(tmp_path_factory.mktemp("even"), forecast_rows=rows)


@pytest.fixture(scope="module")
def reloaded_dir(tmp_path_factory) -> str:
    """Write low-volume villages plus one whose few slots each have more loads than ROWS_PER_TASK."""
    loads = {**dict.fromkeys(range(20), 2), 20: 1000}
    rows = [
        make_reading(v, 180 * s, n)
        for v in loads
        for s in range(3)
        for n in range(loads[v])
    ]
    return write_tables(tmp_path_factory.mktemp("reloaded"), forecast_rows=rows)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(portions, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)


def shuffles(rows) -> int:
    return executed_plan(rows).count("Exchange hashpartitioning")


def largest_task(rows) -> int:
    tagged_rows = rows.selectExpr("*", "spark_partition_id() AS task").collect()
    return max(Counter(row.task for row in tagged_rows).values())


def spy_on_calls(monkeypatch, module, name: str, metric_fn) -> list:
    """Patch a function and return a list that records `metric_fn(rows)` for each call."""
    original_fn, metrics = getattr(module, name), []

    def wrapper(rows, *args):
        metrics.append(metric_fn(rows))
        return original_fn(rows, *args)

    monkeypatch.setattr(module, name, wrapper)
    return metrics


def fan_out_of_scan(rows) -> int:
    """Return the partition count of the shuffle fed by the plan's first file scan."""
    plan_above_scan = executed_plan(rows).partition("FileScan")[0]
    return int(
        re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan_above_scan)[-1]
    )


@pytest.fixture
def fan_outs(spark, monkeypatch):
    """Record the scan fan-out of each ranking call, with a high shuffle partition count set."""
    with settings(spark, {"spark.sql.shuffle.partitions": "600"}):
        yield spy_on_calls(monkeypatch, current, "newest_per_slot", fan_out_of_scan)


def test_ranking_partition_size_is_bounded(spark, skewed_dir, monkeypatch):
    partition_sizes = spy_on_calls(
        monkeypatch, current, "newest_per_slot", largest_task
    )
    latest_df = maintenance.latest_forecasts(spark, skewed_dir)
    assert_same_rows(
        latest_df, run_reference_sql(layers_sql.CURRENT_FORECASTS, skewed_dir)
    )
    assert partition_sizes[-1] < 2 * ROWS_PER_TASK


@pytest.mark.parametrize("tasks, partitions", [(199, 199), (1500, 200), (2400, 300)])
def test_repartition_prefers_larger_partitions_to_shuffle_buffering(
    spark, tasks, partitions
):
    assert (
        portions.repartition_by_key(
            spark.range(1), ["id"], tasks
        ).rdd.getNumPartitions()
        == partitions
    )


def test_merge_does_not_sort_before_shuffle(
    spark, bronze, skewed_dir, tmp_path, monkeypatch
):
    table = ForecastTable(spark, str(tmp_path / "forecasts"))
    table.rebuild(bronze.filter("int(hu) % 2 = 0"))
    plans = spy_on_calls(monkeypatch, tables, "store", executed_plan)
    table.merge(bronze.filter("int(hu) % 2 = 1"))
    assert_same_rows(
        table.read(), run_reference_sql(layers_sql.CURRENT_FORECASTS, skewed_dir)
    )
    after_shuffle, before_shuffle = plans[0].partition("Union")[0].split("Exchange")
    assert "Sort" in after_shuffle and "Sort" not in before_shuffle


def test_hourly_grid_reuses_ranking_partitions(spark, even_dir):
    grid_df = analytics.hourly_forecast_grid(spark, even_dir)
    assert_same_rows(
        grid_df, run_reference_sql(analytics_sql.HOURLY_FORECAST_GRID, even_dir)
    )
    assert shuffles(grid_df) == 1


def test_climate_profiles_reuse_ranking_partitions(spark, even_dir):
    profiles_df = climate.examples(
        current.current_forecasts(Inputs(spark, even_dir).forecast_rows)
    )
    columns = ", ".join([*VILLAGE_KEY, *[f"avg({name})" for name in MEASURES]])
    means_sql = f"SELECT {columns} FROM ({layers_sql.CURRENT_FORECASTS}) GROUP BY ALL"
    assert_same_rows(profiles_df, run_reference_sql(means_sql, even_dir))
    assert shuffles(profiles_df) == 1


def test_daily_weather_reuses_ranking_partitions(spark, even_dir):
    daily_df = village_daily_weather(
        current.current_forecasts(Inputs(spark, even_dir).forecast_rows)
    )
    assert_same_rows(
        daily_df, run_reference_sql(analytics_sql.VILLAGE_DAILY_WEATHER, even_dir)
    )
    assert shuffles(daily_df) == 1


def test_rain_spells_reuse_ranking_partitions(spark, even_dir):
    spells_df = analytics.rain_spells(spark, even_dir)
    assert_same_rows(spells_df, run_reference_sql(analytics_sql.RAIN_SPELLS, even_dir))
    assert shuffles(spells_df) == 1


def test_regional_rollup_shuffles_only_readings_and_area_totals(spark, even_dir):
    rollup_df = analytics.regional_weather_rollup(spark, even_dir)
    assert_same_rows(
        rollup_df, run_reference_sql(analytics_sql.REGIONAL_WEATHER_ROLLUP, even_dir)
    )
    assert shuffles(rollup_df) == 2


def test_rainy_village_detection_reuses_ranking_partitions(
    spark, even_dir, monkeypatch
):
    shuffle_counts = spy_on_calls(monkeypatch, rain, "materialize", shuffles)
    areas_df = analytics.rain_areas(spark, even_dir)
    assert_same_rows(areas_df, run_reference_sql(analytics_sql.RAIN_AREAS, even_dir))
    # One shuffle for the readings and two for the village coordinates.
    assert shuffle_counts == [3]


def test_hourly_grid_scan_avoids_shuffle_buffering(spark, even_dir, fan_outs):
    result_df = analytics.hourly_forecast_grid(spark, even_dir)
    assert_same_rows(
        result_df, run_reference_sql(analytics_sql.HOURLY_FORECAST_GRID, even_dir)
    )
    assert max(fan_outs) <= STREAMED_PARTITIONS


@pytest.mark.parametrize("tasks", [9, 2400])
def test_climate_profiles_scan_avoids_shuffle_buffering(
    spark, even_dir, fan_outs, monkeypatch, tasks
):
    monkeypatch.setattr(current, "tasks_for", lambda rows: tasks)
    profiles_df = climate.examples(
        current.current_forecasts(Inputs(spark, even_dir).forecast_rows)
    )
    columns = ", ".join([*VILLAGE_KEY, *[f"avg({name})" for name in MEASURES]])
    means_sql = f"SELECT {columns} FROM ({layers_sql.CURRENT_FORECASTS}) GROUP BY ALL"
    assert_same_rows(profiles_df, run_reference_sql(means_sql, even_dir))
    assert max(fan_outs) <= STREAMED_PARTITIONS


def test_daily_weather_scan_avoids_shuffle_buffering(spark, even_dir, fan_outs):
    result_df = analytics.village_daily_weather(spark, even_dir)
    assert_same_rows(
        result_df, run_reference_sql(analytics_sql.VILLAGE_DAILY_WEATHER, even_dir)
    )
    assert max(fan_outs) <= STREAMED_PARTITIONS


def test_rain_spells_scan_avoids_shuffle_buffering(spark, even_dir, fan_outs):
    result_df = analytics.rain_spells(spark, even_dir)
    assert_same_rows(result_df, run_reference_sql(analytics_sql.RAIN_SPELLS, even_dir))
    assert max(fan_outs) <= STREAMED_PARTITIONS


def test_regional_rollup_scan_avoids_shuffle_buffering(spark, even_dir, fan_outs):
    result_df = analytics.regional_weather_rollup(spark, even_dir)
    assert_same_rows(
        result_df, run_reference_sql(analytics_sql.REGIONAL_WEATHER_ROLLUP, even_dir)
    )
    assert max(fan_outs) <= STREAMED_PARTITIONS


def test_rain_areas_scan_avoids_shuffle_buffering(spark, even_dir, fan_outs):
    result_df = analytics.rain_areas(spark, even_dir)
    assert_same_rows(result_df, run_reference_sql(analytics_sql.RAIN_AREAS, even_dir))
    assert max(fan_outs) <= STREAMED_PARTITIONS


def test_spread_distributes_duplicates_from_different_partitions(spark):
    duplicates_df = spark.range(0, 4000, numPartitions=40).selectExpr("7 AS value")
    repartitioned_df = portions.spread(duplicates_df, ["value"], 20)
    assert_same_rows(repartitioned_df, duplicates_df)
    assert largest_task(repartitioned_df) < 2 * ROWS_PER_TASK


def test_daily_weather_ranks_hot_key_in_bounded_partitions(
    spark, reloaded_dir, monkeypatch
):
    partition_sizes = spy_on_calls(
        monkeypatch, current, "newest_per_slot", largest_task
    )
    result_df = analytics.village_daily_weather(spark, reloaded_dir)
    assert_same_rows(
        result_df, run_reference_sql(analytics_sql.VILLAGE_DAILY_WEATHER, reloaded_dir)
    )
    assert max(partition_sizes) < 2 * ROWS_PER_TASK


def test_rain_spells_rank_hot_key_in_bounded_partitions(
    spark, reloaded_dir, monkeypatch
):
    partition_sizes = spy_on_calls(
        monkeypatch, current, "newest_per_slot", largest_task
    )
    result_df = analytics.rain_spells(spark, reloaded_dir)
    assert_same_rows(
        result_df, run_reference_sql(analytics_sql.RAIN_SPELLS, reloaded_dir)
    )
    assert max(partition_sizes) < 2 * ROWS_PER_TASK


def test_regional_rollup_ranks_hot_key_in_bounded_partitions(
    spark, reloaded_dir, monkeypatch
):
    partition_sizes = spy_on_calls(
        monkeypatch, current, "newest_per_slot", largest_task
    )
    result_df = analytics.regional_weather_rollup(spark, reloaded_dir)
    assert_same_rows(
        result_df,
        run_reference_sql(analytics_sql.REGIONAL_WEATHER_ROLLUP, reloaded_dir),
    )
    assert max(partition_sizes) < 2 * ROWS_PER_TASK
