"""Tests that external tables reflect the data at their location and never modify or delete it."""

import pytest

from pendopo.plans.catalog import declare_schema, get_tables
from pendopo.plans.derived import Run
from pendopo.plans.queries import catalog_bronze_tables
from pendopo.plans.refresh import build
from pendopo.schemas import DATASET_SCHEMAS
from pendopo.sources.catalog import ExternalTable, create_schema
from pendopo.sources.lake import Lake
from tests.support import assert_same_rows, get_file_mtimes, make_df


def test_external_table_reflects_overwrite_and_drop_preserves_files(spark, tmp_path):
    def build_lake_with_guests(*guest_rows) -> Lake:
        bronze = {
            "bronze_guests": make_df(
                spark, DATASET_SCHEMAS["bronze_guests"], guest_rows
            )
        }
        return build(
            Run(Lake(spark, str(tmp_path / "host's lake"), bronze)), "silver_guests"
        )

    def read_first_two_columns():
        return [row[:2] for row in spark.sql("SELECT * FROM silver.tamu").collect()]

    declare_schema(build_lake_with_guests(("T1", "U1")), "silver")
    assert read_first_two_columns() == [("T1", "U1")]

    lake = build_lake_with_guests(("T2", "U2"))
    assert read_first_two_columns() == [("T2", "U2")]

    mtimes_before = get_file_mtimes(tmp_path)
    get_tables(lake, "silver")["tamu"].drop(spark)
    assert not spark.catalog.tableExists("silver.tamu")
    declare_schema(lake, "silver")
    assert (
        read_first_two_columns() == [("T2", "U2")]
        and get_file_mtimes(tmp_path) == mtimes_before
    )


def test_managed_table_of_the_same_name_is_not_dropped(spark, tmp_path):
    create_schema(spark, "owned", str(tmp_path / "owned"))
    spark.range(1).write.saveAsTable("owned.numbers")
    with pytest.raises(ValueError, match="isn't external"):
        ExternalTable(
            "owned", "numbers", {"id": "bigint"}, str(tmp_path / "other")
        ).declare(spark)
    assert_same_rows(spark.table("owned.numbers"), [(0,)])


def test_bronze_row_counts_are_reported_after_drop_and_recreate(
    spark, awkward_dir, monkeypatch
):
    spark.sql("DROP TABLE IF EXISTS bronze.tamu")
    drop_calls, original_drop = [], ExternalTable.drop

    def record_and_drop(table: ExternalTable, session) -> None:
        drop_calls.append((table.name, session.catalog.tableExists(table.full_name)))
        original_drop(table, session)

    monkeypatch.setattr(ExternalTable, "drop", record_and_drop)
    row_counts = catalog_bronze_tables(spark, awkward_dir).filter("table_name = 'tamu'")
    assert ("tamu", True) in drop_calls and row_counts.first().row_count > 0
