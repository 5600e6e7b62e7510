"""Test ingestion, refresh and crash recovery on a lake that persists between runs."""

import json
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pendopo.defaults import RUN_TIME
from pendopo.layers import duckdb_sql as layers_sql
from pendopo.layers import landing
from pendopo.maintenance.compaction import compact_bronze_weather
from pendopo.plans import chains, queries
from pendopo.plans.derived import Run
from pendopo.plans.duckdb_sql import REFRESHED_ROW_COUNTS
from pendopo.plans.jobs import JOBS, RECEPTION_FACTS
from pendopo.plans.refresh import IncompleteInputError, refresh
from pendopo.schemas import DATASET_SCHEMAS, GUEST_SHEET, INPUT_SCHEMAS
from pendopo.sources import files as files_module
from pendopo.sources.filesystem import Location
from pendopo.sources.inputs import Inputs
from pendopo.sources.lake import Lake
from pendopo.sources.lease import LeaseHeldError, LeaseLostError
from pendopo.sources.progress import CheckpointedTable
from tests import awkward
from tests.support import (
    Interrupted,
    assert_same_rows,
    run_reference_sql,
    get_file_mtimes,
    make_df,
    interrupt,
    compressed_size_ratio,
    settings,
    read_decompressed,
    write_tables,
)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


def read_raw_records(lake: Lake, dataset: str) -> list:
    files = get_file_mtimes(lake.path(dataset))
    return [
        json.loads(line) for path in files for line in path.read_bytes().splitlines()
    ]


def test_jobs_are_in_topological_order():
    order = list(JOBS)
    assert all(
        set(job.needs) <= set(order[: order.index(name)]) for name, job in JOBS.items()
    )


def test_landing_appends_complete_documents_and_preserves_existing_files(lake, inputs):
    status_df = landing.land_responses(lake, inputs.forecast_docs)
    accepted = status_df.filter("landed").join(inputs.forecast_docs, "doc_id").collect()
    first_load_mtimes = get_file_mtimes(lake.path("raw_forecasts"))

    landing.land_responses(lake, inputs.forecast_docs)

    documents = [json.dumps(json.loads(row.body)) for row in accepted]
    assert_same_rows(
        map(json.dumps, read_raw_records(lake, "raw_forecasts")), documents * 2
    )
    assert (
        first_load_mtimes.items() < get_file_mtimes(lake.path("raw_forecasts")).items()
    )


def test_sheet_rows_land_exactly_once_when_cursor_save_fails(spark, lake, monkeypatch):
    def land(*rows):
        return landing.land_sheet(
            lake, GUEST_SHEET, make_df(spark, INPUT_SCHEMAS["guest_sheet"], rows)
        )

    land((1, 1, "a"), (2, 7, "b"))
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(CheckpointedTable, "save", interrupt)
        land((1, 1, "a"), (1, 2, "c"))
    assert lake.version("raw_guests") is None
    land((1, 1, "edited"), (1, 2, "c"), (1, 3, None), (2, 6, "shortened"))

    landed_codes = [
        record["kode_tamu"] for record in read_raw_records(lake, "raw_guests")
    ]
    assert sorted(landed_codes) == ["", "a", "b", "c"]
    assert_same_rows(landing.load_cursors(lake, GUEST_SHEET), [(1, 3), (2, 7)])

    before = get_file_mtimes(lake.root)
    assert land((1, 3, None)).isEmpty() and get_file_mtimes(lake.root) == before


def test_bronze_weather_ingests_each_document_exactly_once(
    spark, lake, awkward_dir, tmp_path
):
    responses = awkward.generate_tables()["forecast_docs"]
    second_half_dir = write_tables(tmp_path / "half", forecast_docs=responses[50:])
    append_counts = [
        queries.bronze_weather(spark, data_dir, lake.root).count()
        for data_dir in (second_half_dir, awkward_dir, awkward_dir)
    ]
    readings = run_reference_sql(layers_sql.BRONZE_WEATHER, awkward_dir)
    assert_same_rows(lake.read("bronze_weather"), readings)
    assert (
        sum(append_counts) == len(readings)
        and min(append_counts[:2]) > append_counts[2] == 0
    )


def test_failed_refresh_resumes_and_later_runs_process_only_changes(
    spark, lake, inputs, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setitem(
            JOBS, "silver_guests", replace(JOBS["silver_guests"], action=interrupt)
        )
        chains.refresh_all(inputs, lake.root)
    assert (
        lake.version("gold_daily_weather")
        and not Path(lake.path("gold_attendance")).exists()
    )

    mtimes_after_crash = get_file_mtimes(lake.root)
    counts = chains.refresh_all(inputs, lake.root).collect()
    assert_same_rows(counts, run_reference_sql(REFRESHED_ROW_COUNTS, inputs.folder))
    assert mtimes_after_crash.items() < get_file_mtimes(lake.root).items()

    compact_bronze_weather(lake)
    unchanged = [
        "raw_forecasts",
        "bronze_weather",
        "bronze_invitations",
        "gold_calendar",
    ]
    before = [get_file_mtimes(lake.path(dataset)) for dataset in unchanged]
    tables = awkward.generate_tables()
    tables["guest_sheet"].append({"book_id": 1, "row_no": 502})
    new_inputs = Inputs(spark, write_tables(tmp_path / "grown", **tables))

    rerun_df = chains.refresh_all(
        new_inputs, lake.root, run_time=RUN_TIME + timedelta(minutes=1)
    )

    new_counts = {row.dataset: row.row_count for row in rerun_df.collect()}
    incremented = {
        row.dataset for row in counts if new_counts[row.dataset] == row.row_count + 1
    }
    assert incremented == {"bronze_guests", "silver_guests", "gold_dim_guests"}
    assert [get_file_mtimes(lake.path(dataset)) for dataset in unchanged] == before


def test_refresh_can_stop_and_resume_after_every_job(lake, inputs):
    context = Run(lake, inputs, import_history=True)
    for job_count in range(1, len(JOBS)):
        refresh(context, list(JOBS)[:job_count])
    counts_df = chains.refresh_all(inputs, lake.root)
    assert_same_rows(counts_df, run_reference_sql(REFRESHED_ROW_COUNTS, inputs.folder))


def test_refresh_rejects_incomplete_inputs_and_unknown_jobs(lake):
    Path(lake.path("silver_guests")).mkdir(parents=True)
    with pytest.raises(IncompleteInputError, match="silver_guests"):
        refresh(Run(lake), ["gold_gift_finance"])
    with pytest.raises(ValueError, match="no such jobs"):
        refresh(Run(lake), ["gold_nothing"])


def test_refresh_fails_while_another_writer_holds_the_lease(lake):
    with lake.sole_writer(), pytest.raises(LeaseHeldError):
        refresh(Run(lake), ["gold_calendar"])


def test_no_job_starts_after_the_lease_is_lost(lake, inputs, monkeypatch):
    def simulate_lease_loss(context: Run) -> None:
        context.lake.loads("raw_guests").create()
        Path(lake.root, "leases", "2").touch()

    monkeypatch.setitem(
        JOBS, "raw_guests", replace(JOBS["raw_guests"], action=simulate_lease_loss)
    )
    with pytest.raises(LeaseLostError):
        refresh(Run(lake, inputs), ["raw_guests", "bronze_guests"])
    assert lake.version("bronze_guests") is None


def test_rerun_without_new_input_rewrites_only_time_dependent_datasets(lake, inputs):
    def refresh_and_diff(offset: timedelta, **options) -> set[str]:
        before = {
            dataset: get_file_mtimes(lake.path(dataset)) for dataset in DATASET_SCHEMAS
        }
        chains.refresh_all(inputs, lake.root, run_time=RUN_TIME + offset, **options)
        return {
            name
            for name, mtimes in before.items()
            if get_file_mtimes(lake.path(name)) != mtimes
        }

    silver = {dataset for dataset in DATASET_SCHEMAS if dataset.startswith("silver")}
    assert refresh_and_diff(timedelta(0)) == set(DATASET_SCHEMAS)
    guests = lake.read("silver_guests").drop("updated_at").collect()

    assert refresh_and_diff(timedelta(minutes=1), incremental=True) == set()
    assert refresh_and_diff(timedelta(minutes=2)) == silver
    assert refresh_and_diff(timedelta(days=1), incremental=True) == silver | {
        "gold_attendance"
    }
    assert_same_rows(
        lake.read("silver_guests"), [(*x, RUN_TIME + timedelta(1)) for x in guests]
    )


def test_incremental_runs_append_files_and_match_full_rebuild(spark, lake, tmp_path):
    tables = awkward.generate_tables()
    rebuilt_lake = Lake(spark, str(tmp_path / "rebuilt"))
    responses = list(tables["forecast_docs"])
    revised = [
        {
            **row,
            "doc_id": row["doc_id"] + 10_000,
            "body": row["body"].replace('"hu"', '"later"'),
        }
        for row in responses[:20]
        if row["body"]
    ]
    for step, documents in enumerate([responses[50:], responses, responses + revised]):
        guest = {
            "kode_tamu": "T",
            "created_at": f"1{step}/01/2026 9:00:00",
            "nominal": "7",
        }
        tables["guest_sheet"].append({"book_id": 77, "row_no": step + 1, **guest})
        tables["invitation_sheet"].append({"book_id": 77, "row_no": step + 1})
        tables["forecast_docs"] = documents
        inputs = Inputs(spark, write_tables(tmp_path / str(step), **tables))
        before = {
            dataset: get_file_mtimes(lake.path(dataset)).items()
            for dataset in DATASET_SCHEMAS
        }
        chains.refresh_all(inputs, lake.root, incremental=True)
    chains.refresh_all(inputs, rebuilt_lake.root)

    for dataset in DATASET_SCHEMAS:
        assert_same_rows(lake.read(dataset), rebuilt_lake.read(dataset))
        has_date_key = "date_key" in DATASET_SCHEMAS[dataset]
        assert (
            has_date_key
            or before[dataset] < get_file_mtimes(lake.path(dataset)).items()
        )


def test_checkpoint_file_count_is_bounded_and_load_directories_are_not_listed(
    spark, lake, tmp_path, monkeypatch
):
    listed_paths = []
    original_names = Location.names
    file_counts = []
    monkeypatch.setattr(
        Location,
        "names",
        lambda self: listed_paths.append(self.path) or original_names(self),
    )
    for load_count in range(1, 6):
        data_dir = write_tables(
            tmp_path / str(load_count),
            guest_sheet=[(1, n + 1) for n in range(load_count)],
            forecast_docs=[
                (-40 * n, RUN_TIME, '{"data":[{"cuaca":[[{}]]}]}')
                for n in range(load_count)
            ],
        )
        listed_paths.clear()
        refresh(
            Run(lake, Inputs(spark, data_dir)),
            ["raw_guests", "raw_forecasts", "bronze_weather"],
        )
        file_counts.append(len(get_file_mtimes(f"{lake.root}/progress")))

    assert len(set(file_counts[1:])) == 1 and listed_paths == [f"{lake.root}/leases"]
    assert (
        lake.read("bronze_weather").count()
        == len(read_raw_records(lake, "raw_guests"))
        == 5
    )


def test_landing_fails_on_stale_checkpoint(spark, lake):
    Path(lake.loads("raw_guests").load_path(2)).mkdir(parents=True)
    with pytest.raises(RuntimeError, match="older than its loads"):
        landing.land_sheet(
            lake, GUEST_SHEET, make_df(spark, INPUT_SCHEMAS["guest_sheet"], [(1, 1)])
        )


def test_output_has_declared_schemas_snappy_compression_and_sorted_facts(
    spark, lake, sample_dir
):
    conf_overrides = {
        "spark.sql.parquet.compression.codec": "gzip",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf_overrides):
        chains.refresh_all(Inputs(spark, sample_dir), lake.root)

    for dataset, schema in DATASET_SCHEMAS.items():
        files = get_file_mtimes(lake.path(dataset))
        assert spark.read.parquet(str(min(files))).dtypes == [*schema.items()]
        footers = [pq.read_metadata(path) for path in files]
        assert {
            x.row_group(0).column(0).compression for x in footers if x.num_rows
        } == {"SNAPPY"}

    for fact in (*RECEPTION_FACTS, "gold_daily_weather"):
        sort_keys = [
            name
            for name in ("date_key", "jam", "lokasi_id")
            if name in DATASET_SCHEMAS[fact]
        ]
        stored_table = pq.read_table(
            sorted(get_file_mtimes(lake.path(fact))), columns=sort_keys
        )
        sorted_table = stored_table.sort_by(
            [(name, "ascending") for name in sort_keys], null_placement="at_start"
        )
        assert stored_table.num_rows > 1 and stored_table == sorted_table


def test_refresh_compresses_imported_history(spark, lake, tmp_path):
    guests = [(1, row_no, RUN_TIME, f"T{row_no}") for row_no in range(500)]
    inputs = Inputs(spark, write_tables(tmp_path / "inputs", guest_rows=guests))
    chains.refresh_all(inputs, lake.root, jobs=["raw_guests", "bronze_guests"])
    assert_same_rows(
        lake.read("bronze_guests").select("kode_tamu"), [row[3:] for row in guests]
    )
    assert compressed_size_ratio(lake.path("raw_guests")) < 0.3


def test_refresh_writes_bulk_load_as_small_compressed_files(
    spark, lake, tmp_path, monkeypatch
):
    # The documents are synthetic test data.
    days = [{"cuaca": [[{"t": hour} for hour in range(24)]]}]
    bodies = [
        json.dumps({"lokasi": {"desa": str(n)}, "data": days}) for n in range(300)
    ]
    documents = [(n, RUN_TIME, body) for n, body in enumerate(bodies)]
    inputs = Inputs(spark, write_tables(tmp_path / "inputs", forecast_docs=documents))
    monkeypatch.setattr(files_module, "BULK_BYTES", 10_000, raising=False)
    chains.refresh_all(inputs, lake.root, jobs=["raw_forecasts", "bronze_weather"])
    assert_same_rows(lake.read("raw_forecasts"), [(body,) for body in bodies])
    assert lake.read("bronze_weather").count() == 300 * 24
    assert compressed_size_ratio(lake.path("raw_forecasts")) < 0.3
    assert all(
        len(read_decompressed(path)) < 11_000
        for path in get_file_mtimes(lake.path("raw_forecasts"))
    )
