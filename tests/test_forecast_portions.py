"""Forecasts are ranked in portions of the advisory size, however many rows a file holds."""

from collections import Counter
from datetime import timedelta

import pytest

from pendopo.analytics import queries as analytics
from pendopo.defaults import RUN_TIME
from pendopo.layers import current
from pendopo.maintenance import queries as maintenance
from pendopo.models import queries as models
from tests.support import Interrupted, settings, write_tables

QUERIES = [
    analytics.condition_ranking,
    maintenance.forecast_upsert,
    analytics.hourly_forecast_grid,
    maintenance.latest_forecasts,
    models.village_climate_clusters,
    analytics.village_daily_weather,
    analytics.rain_spells,
    analytics.regional_weather_rollup,
    analytics.rain_areas,
]
ROW_COUNT = 8000
SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture(scope="module")
def one_file_dir(tmp_path_factory) -> str:
    """Made-up readings of 200 villages, all in one file."""
    rows = [
        dict.fromkeys(("provinsi", "kotkab", "kecamatan", "desa"), str(n % 200))
        | {
            "ingested_at": RUN_TIME,
            "local_datetime": str(RUN_TIME + timedelta(hours=n // 200)),
        }
        for n in range(ROW_COUNT)
    ]
    return write_tables(tmp_path_factory.mktemp("one_file"), forecast_rows=rows)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_no_task_ranks_a_whole_file(spark, one_file_dir, query, monkeypatch):
    sizes = []

    def count_and_stop(forecasts):
        rows = forecasts.selectExpr("*", "spark_partition_id() AS task").collect()
        sizes.extend(Counter(row.task for row in rows).values())
        raise Interrupted

    monkeypatch.setattr(current, "newest_per_slot", count_and_stop)
    with settings(spark, SMALL_PARTITION_SETTINGS), pytest.raises(Interrupted):
        query(spark, one_file_dir)
    assert sum(sizes) == ROW_COUNT and max(sizes) < ROW_COUNT / 4
