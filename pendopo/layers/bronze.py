"""Flatten raw JSON into rows of unmodified string values."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, exists, inline, isnull, when

from pendopo.functions.json_text import (
    allow_duplicate_json_keys,
    quote_numbers,
    parse_object,
    parse_text_fields,
    parse_member_lenient,
)
from pendopo.operators.nested import explode_levels
from pendopo.operators.projection import with_costly_columns
from pendopo.schemas import FORECAST_DOCUMENT, SHEET_FIELDS, string_columns


def with_parsed_document(df: DataFrame, json_col: str) -> DataFrame:
    """Parse `json_col` into a forecast `document` column, null unless it is a single JSON object.

    Array elements of the wrong type become null. Only documents with a null array are reparsed,
    to distinguish a type mismatch from an array that is actually missing.
    """
    allow_duplicate_json_keys(df.sparkSession)
    quoted = col("quoted")
    document = col("document")
    data = col("document.data")
    has_null_array = data.isNull() | exists(data["cuaca"], isnull)
    reparsed_data = when(
        has_null_array, parse_member_lenient(quoted, "data", FORECAST_DOCUMENT["data"])
    )
    projections = [
        {"quoted": quote_numbers(col(json_col))},
        {"document": parse_object(quoted, FORECAST_DOCUMENT)},
        {"document": document.withField("data", coalesce(reparsed_data, data))},
    ]
    return reduce(with_costly_columns, projections, df).drop("quoted")


def flatten_documents(
    df: DataFrame, json_col: str, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Explode the forecast documents in `json_col` into one row per reading, with location fields."""
    readings = col("document.data.cuaca")
    location_fields = "document.lokasi.*"
    return explode_levels(
        with_parsed_document(df, json_col),
        readings,
        depth=3,
        keep=[*keep, location_fields],
    )


def extract_response_readings(responses_df: DataFrame) -> DataFrame:
    """Flatten responses into bronze rows, with `doc_id` and the fetch time as `ingested_at`.

    Supports streaming DataFrames. Bodies that aren't forecast documents produce no rows.
    """
    metadata_cols = ["doc_id", col("fetched_at").alias("ingested_at")]
    return flatten_documents(responses_df, "body", metadata_cols)


def sheet_records(lines: DataFrame, sheet: str) -> DataFrame:
    """Parse a sheet's known fields, skipping blank lines. Malformed lines produce all-null rows."""
    record = parse_text_fields(col("line"), string_columns(SHEET_FIELDS[sheet]))
    return lines.filter(col("line").rlike(r"\S")).select(inline(array(record)))
