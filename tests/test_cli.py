"""Tests for the `pendopo` CLI, run in the shared test Spark session."""

import shutil
from pathlib import Path

import pytest

from pendopo.analytics.duckdb_sql import TOP_GIFT_ADDRESSES
from pendopo.cli import QUERIES, main
from pendopo.layers.duckdb_sql import DOCUMENT_READINGS, GIFT_FINANCE
from pendopo.sources.inputs import BRONZE_TABLES
from pendopo.streaming.duckdb_sql import LATEST_GUEST_DELIVERIES
from tests.support import assert_same_rows, run_reference_sql

pytestmark = pytest.mark.usefixtures("spark")


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)


def test_every_query_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"`{name}`" not in guide] == []


def test_query_accepts_parameters_as_options(spark, awkward_dir, tmp_path):
    output = str(tmp_path / "result")
    options = ["--inputs", awkward_dir, "--limit", "2", "--output", output]
    assert main(["query", "top_gift_addresses", *options]) == 0
    expected = run_reference_sql(
        f"FROM ({TOP_GIFT_ADDRESSES}) WHERE place <= 2", awkward_dir
    )
    assert_same_rows(spark.read.parquet(output), expected)


def test_refresh_runs_named_job_and_output_is_queryable(awkward_dir, tmp_path, capsys):
    lake_args = ["--lake", str(tmp_path)]
    assert (
        main(["refresh", *lake_args, "--inputs", awkward_dir, "--job", "gold_calendar"])
        == 0
    )
    assert main(["sql", *lake_args, "SELECT max(date_key) FROM gold.dim_time"]) == 0
    assert "2030-12-31" in capsys.readouterr().out


def test_job_with_missing_inputs_fails_with_error_message(
    awkward_dir, tmp_path, caplog
):
    options = [
        "--lake",
        str(tmp_path),
        "--inputs",
        awkward_dir,
        "--job",
        "silver_guests",
    ]
    assert main(["refresh", *options]) == 1
    assert "needs ['bronze_guests']" in caplog.text


def test_stream_once_processes_available_files_and_stops(spark, awkward_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{awkward_dir}/forecast_docs.parquet", tmp_path / "inbox")
    options = ["--source", f"{tmp_path}/inbox", "--folder", f"{tmp_path}/job", "--once"]
    assert main(["stream", "bronze_weather", *options, "--batch-bytes", "1000"]) == 0
    result_df = spark.read.parquet(f"{tmp_path}/job/readings")
    assert_same_rows(result_df, run_reference_sql(DOCUMENT_READINGS, awkward_dir))


def test_published_gold_is_queryable_by_table_name(spark, awkward_dir, tmp_path):
    for table in BRONZE_TABLES.values():
        (tmp_path / f"{table}.parquet").mkdir()
        shutil.copy(f"{awkward_dir}/{table}.parquet", tmp_path / f"{table}.parquet")
    folder_args = ["--folder", f"{tmp_path}/gold"]
    output = f"{tmp_path}/result"
    with pytest.raises(SystemExit, match="nothing has been published"):
        main(["read", *folder_args, "SELECT 1"])

    assert main(["publish", *folder_args, "--inputs", str(tmp_path), "--once"]) == 0
    assert (
        main(["read", *folder_args, "--output", output, "SELECT * FROM fact_keuangan"])
        == 0
    )
    assert_same_rows(
        spark.read.parquet(output), run_reference_sql(GIFT_FINANCE, awkward_dir)
    )


def test_compact_fails_on_empty_lake(tmp_path, caplog):
    assert main(["compact", "--lake", str(tmp_path)]) == 1
    assert "refresh it first" in caplog.text


def test_stream_requiring_complete_loads_rejects_batch_limit(tmp_path):
    options = [
        "--source",
        str(tmp_path),
        "--folder",
        str(tmp_path),
        "--batch-bytes",
        "1000",
    ]
    with pytest.raises(SystemExit, match="each load whole"):
        main(["stream", "rain_alerts", *options])


def test_streaming_table_is_queryable_by_name(spark, awkward_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{awkward_dir}/guest_rows.parquet", tmp_path / "inbox")
    job_args = [
        "--source",
        f"{tmp_path}/inbox",
        "--folder",
        f"{tmp_path}/live/silver_guests",
        "--once",
    ]
    assert main(["stream", "silver_guests", *job_args]) == 0

    folder_args = ["--lake", f"{tmp_path}/lake", "--streams", f"{tmp_path}/live"]
    assert (
        main(
            [
                "sql",
                *folder_args,
                "--output",
                f"{tmp_path}/result",
                "SELECT * FROM live.tamu",
            ]
        )
        == 0
    )
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert_same_rows(result_df, run_reference_sql(LATEST_GUEST_DELIVERIES, awkward_dir))
