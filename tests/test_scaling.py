"""Physical plan properties that matter only at large data volumes."""

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, lit, md5, when

from pendopo.analytics import queries as analytics
from pendopo.defaults import RUN_TIME
from pendopo.layers import bronze, current, gold, silver
from pendopo.operators import components
from pendopo.operators.joins import lookup_join
from tests.support import executed_plan, settings

# Makes the planner treat a few megabytes of test data as it would terabytes.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.shuffle.partitions": "40",
}


def test_lookup_join_handles_skew_against_unmaterialized_aggregate(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(90_000, numPartitions=6).select(key, md5(col("id").cast("string")))
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert "skew=true" in executed_plan(
            lookup_join(df, df.groupBy("key").count(), ["key"])
        )


def test_attendance_counts_a_trillion_pairs_without_join_fanout(spark):
    df = spark.range(1_000_000).select(
        lit("").alias("kode_undangan"),
        lit("T").alias("kode_tamu"),
        lit(RUN_TIME.date()).alias("created_at"),
    )
    assert gold.attendance(df, df).collect() == [
        (RUN_TIME.date(), 10**12, 10**12, 0, 0)
    ]


def test_duplicates_are_dropped_before_the_only_key_shuffle(inputs):
    """Each plan shuffles by key once. Forecasts are also rebalanced first, without a sort."""
    _, forecasts_stage, scan_stage = executed_plan(
        current.current_forecasts(inputs.forecast_rows)
    ).split("Exchange")
    assert "REBALANCE_PARTITIONS_BY_COL" in scan_stage and "Sort" not in scan_stage
    _, deliveries_stage = executed_plan(
        current.latest_deliveries(inputs.guest_rows)
    ).split("Exchange")
    for before_shuffle in (forecasts_stage, deliveries_stage):
        assert re.search("WindowGroupLimit .* Partial", before_shuffle)


def test_facts_prune_unused_columns(inputs):
    plan = executed_plan(
        gold.hourly_arrivals(silver.guests(inputs.guest_rows, RUN_TIME))
    )
    assert "ReadSchema: struct<kode_tamu:string,created_at:string>" in plan


def test_daily_summary_needs_one_scan_and_no_join(inputs):
    plan = executed_plan(
        gold.summarize_days(silver.weather(inputs.forecast_rows, RUN_TIME))
    )
    assert plan.count("FileScan") == 1 and "Join" not in plan and "Window" not in plan


def test_documents_are_parsed_once_and_not_shuffled(inputs):
    plan = executed_plan(bronze.extract_response_readings(inputs.forecast_docs))
    assert plan.count("from_json(") == plan.count("regexp_replace(") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "query",
    [
        analytics.arrival_weather,
        analytics.turnout_by_weather,
        analytics.peak_arrival_window,
    ],
    ids=lambda query: query.__name__,
)
def test_reports_avoid_single_node_bottlenecks(spark, awkward_dir, query):
    with settings(spark, LARGE_SCALE_SETTINGS):
        plan = executed_plan(query(spark, awkward_dir))
    assert not re.search("Cartesian|Broadcast|SinglePartition|Python", plan)


@pytest.mark.parametrize(
    "query",
    [
        analytics.arrival_weather,
        analytics.turnout_by_weather,
        analytics.reception_eve_forecast,
    ],
    ids=lambda query: query.__name__,
)
def test_forecasts_are_pruned_to_venue_dates_before_any_shuffle(
    spark, sample_dir, query
):
    above_scan, _ = re.split(
        r"FileScan parquet \[ingested_at", executed_plan(query(spark, sample_dir))
    )
    below_ranking = above_scan.rpartition("WindowGroupLimit")[2]
    assert "LeftSemi" in below_ranking and "Exchange" not in below_ranking


def test_arrivals_are_not_partitioned_by_workbook_alone(spark, sample_dir):
    with settings(spark, LARGE_SCALE_SETTINGS):
        plan = executed_plan(analytics.arrival_weather(spark, sample_dir))
    above_scan, _ = re.split(r"FileScan parquet \[book_id#\w+,row_no", plan)
    assert "hour" in above_scan.rpartition("Exchange")[2].splitlines()[0]


def test_dashboard_aggregates_each_table_once(spark, sample_dir):
    assert (
        executed_plan(analytics.daily_dashboard(spark, sample_dir)).count("FileScan")
        == 3
    )


def test_task_code_deserializes_without_importing_the_package(tmp_path):
    pickled_func = cloudpickle.dumps(components._contract_in_chunks)
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'pendopo' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_func, cwd=tmp_path, check=True
    )
