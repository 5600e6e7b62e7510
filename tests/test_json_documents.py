"""Tests for irregular raw JSON. All documents are synthetic, and some are deliberately malformed."""

import pytest

from pendopo.plans.queries import bronze_weather
from pendopo.quality.json_drift import build_field_inventory
from pendopo.quality.queries import forecast_document_audit
from pendopo.streaming.queries import stream_bronze_weather
from tests.support import (
    assert_same_rows,
    parse_datetime,
    executed_plan,
    make_df,
    write_tables,
)

# Documents with an array element of the wrong type, mapped to their expected temperatures.
MIXED_TYPE_CASES = {
    '{"data":[{"cuaca":[[{"t":1},"x",{"t":0.10}]]}]}': ["1", None, "0.10"],
    '{"data":[{"cuaca":[[{"t":2}]]},5]}': ["2"],
    '{"data":[{"cuaca":[{"t":9},[{"t":3,"t":4}],7]},{"cuaca":[[{"t":true}]]}]}': [
        "4",
        "true",
    ],
}


def build_inventory(spark, *documents: str):
    rows = [("s", parse_datetime("2026-01-01"), document) for document in documents]
    inventory_df = build_field_inventory(
        make_df(spark, "source string, seen_at timestamp_ntz, text string", rows)
    )
    return inventory_df.select("path", "json_type", "occurrences", "documents")


@pytest.fixture(scope="module")
def strays_dir(tmp_path_factory) -> str:
    responses = [
        (n, parse_datetime("2026-01-01"), body)
        for n, body in enumerate(MIXED_TYPE_CASES)
    ]
    return write_tables(tmp_path_factory.mktemp("strays"), forecast_docs=responses)


@pytest.mark.parametrize("query", [bronze_weather, stream_bronze_weather])
def test_preserves_valid_readings_in_mixed_type_arrays(spark, strays_dir, query):
    expected = [
        (t,) for temperatures in MIXED_TYPE_CASES.values() for t in temperatures
    ]
    assert_same_rows(query(spark, strays_dir).select("t"), expected)


def test_audit_counts_readings_in_mixed_type_arrays(spark, strays_dir):
    audit_df = forecast_document_audit(spark, strays_dir).select("doc_id", "readings")
    assert_same_rows(audit_df, enumerate(map(len, MIXED_TYPE_CASES.values())))


def test_values_and_documents_are_counted_by_path_and_type(spark):
    inventory_df = build_inventory(
        spark, '{"a":[1,2.5,"3",null,[true]],"B":{}}', '{"a":[1e999]}', "{}"
    )
    assert_same_rows(
        inventory_df,
        [
            ("a", "array", 2, 2),
            ("a[]", "number", 3, 2),
            ("a[]", "string", 1, 1),
            ("a[]", "null", 1, 1),
            ("a[]", "array", 1, 1),
            ("a[][]", "boolean", 1, 1),
            ("B", "object", 1, 1),
        ],
    )


def test_inventory_traverses_all_nesting_levels(spark):
    rows = build_inventory(spark, '{"a":[' * 200 + "1" + "]}" * 200).collect()
    assert len(rows) == 400 and (".".join(["a[]"] * 200), "number", 1, 1) in rows


def test_inventory_keeps_last_duplicate_key_and_skips_documents_with_trailing_text(
    spark,
):
    inventory_df = build_inventory(
        spark,
        '{"a":1,"a":"x"}',
        '{"b":1} x',
        '{"b":1},{"b":1}',
        '{"b":1}]',
        "[1]",
        None,
    )
    assert_same_rows(inventory_df, [("a", "string", 1, 1)])


def test_inventory_uses_one_shuffle_and_no_python_udfs(spark):
    plan = executed_plan(build_inventory(spark, '{"a":1}'))
    assert "Arrow" not in plan and "Python" not in plan and plan.count("Exchange") == 1
