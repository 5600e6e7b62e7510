"""Data quality audits quarantine every rejected record with its raw values intact."""

from pendopo.layers import duckdb_sql as layers_sql
from pendopo.layers.silver import clean_guests
from pendopo.quality import duckdb_sql as quality_sql
from pendopo.quality import queries
from tests.support import assert_same_rows, to_multiset, run_reference_sql


def test_accepted_and_quarantined_guests_reconcile_with_input(spark, inputs, tmp_path):
    queries.guest_validation(spark, inputs.folder, str(tmp_path))
    accepted_df = spark.read.parquet(f"{tmp_path}/guest_validation/accepted")
    quarantined_df = spark.read.parquet(f"{tmp_path}/guest_validation/quarantine").drop(
        "faults"
    )

    assert to_multiset(quarantined_df) < to_multiset(inputs.guest_rows)
    assert_same_rows(
        accepted_df.unionByName(clean_guests(quarantined_df)),
        run_reference_sql(layers_sql.CLEAN_GUEST_ROWS, inputs.folder),
    )


def test_invalid_readings_are_quarantined_raw_with_failed_rules(
    spark, inputs, tmp_path
):
    summary = queries.forecast_validation(spark, inputs.folder, str(tmp_path)).collect()
    quarantined = spark.read.parquet(
        f"{tmp_path}/forecast_validation/quarantine"
    ).collect()

    assert to_multiset(row[:-1] for row in quarantined) < to_multiset(
        inputs.forecast_rows
    )
    assert sum(len(row.failed_rules) for row in quarantined) == sum(
        row.failed for row in summary
    )


def test_documents_without_readings_are_quarantined_with_body(
    spark, awkward_dir, tmp_path
):
    queries.forecast_document_audit(spark, awkward_dir, str(tmp_path))
    expected_sql = f"""
        SELECT doc_id, fetched_at, body, status
        FROM ({quality_sql.DOCUMENT_STATUSES}) JOIN forecast_docs USING (doc_id)
        WHERE readings = 0"""
    quarantined_df = spark.read.parquet(f"{tmp_path}/document_audit/quarantine")
    assert_same_rows(quarantined_df, run_reference_sql(expected_sql, awkward_dir))
