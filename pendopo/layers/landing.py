"""Landing layer: ingest forecast responses and sheet rows into append-only raw directories.

Each load is written before its progress checkpoint, which determines the next load ID. If a run
fails between the two writes, the retry overwrites the same load, so no data is lost or duplicated.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    coalesce,
    col,
    expr,
    lit,
    schema_of_variant,
    shiftright,
    when,
    zeroifnull,
)

from pendopo.functions.clock import wall_clock_literal
from pendopo.functions.json_text import to_single_line, parse_object
from pendopo.functions.text import null_as_empty
from pendopo.operators.joins import lookup_join
from pendopo.schemas import (
    GUEST_SHEET,
    INVITATION_SHEET,
    SHEET_FIELDS,
    SHEET_ROW_KEY,
    TIME,
    bigint_columns,
    string_columns,
)
from pendopo.sources.files import read_json, store, write_json, write_lines_by_size
from pendopo.sources.lake import Lake
from pendopo.sources.scratch import cached

RAW_FORECASTS = "raw_forecasts"
RAW_SHEETS = {GUEST_SHEET: "raw_guests", INVITATION_SHEET: "raw_invitations"}

RESPONSE_RECEIPT_SCHEMA = {
    "doc_id": "bigint",
    "fetched_at": TIME,
    "landed": "boolean",
    "desa": "string",
    "data_entries": "int",
}
CURSOR_SCHEMA = bigint_columns(["book_id", "last_row"])

# Bitmap of processed response IDs: one bit per ID, packed into 64-bit words.
_ID_BITMAP_SCHEMA = bigint_columns(["word", "bits"])

# Minimal schema for extracting document metadata, with types that accept any JSON value.
_ENVELOPE_SCHEMA = {"lokasi": "struct<desa variant>", "data": "array<string>"}


def parse_document_envelope(body: Column) -> Column:
    """Parse `body` into a struct of `lokasi.desa` and raw `data` entries, or null if malformed."""
    return parse_object(body, _ENVELOPE_SCHEMA)


def with_response_metadata(responses: DataFrame) -> DataFrame:
    """Add each response's validity flag (`landed`), village and data entry count."""
    village = col("outline.lokasi.desa")
    return responses.withColumn("outline", parse_document_envelope(col("body"))).select(
        *responses.columns,
        col("outline").isNotNull().alias("landed"),
        when(schema_of_variant(village) == "STRING", village.cast("string")).alias(
            "desa"
        ),
        array_size("outline.data").alias("data_entries"),
    )


def next_load(lake: Lake, raw_dataset: str) -> int:
    """Return the next load ID. That load may be partially written, but no later one may exist."""
    loads = lake.loads(raw_dataset)
    load_id = lake.progress(raw_dataset).next_load()
    loads.create()
    if loads.has_begun(load_id + 1):
        raise RuntimeError(
            f"the saved progress of {raw_dataset} is older than its loads"
        )
    return load_id


def _bitmap_word_index() -> Column:
    return shiftright("doc_id", 6).alias("word")


def _bitmap_mask() -> Column:
    return expr("shiftleft(1L, int(doc_id & 63))")


def land_responses(lake: Lake, responses: DataFrame) -> DataFrame:
    """Append valid JSON object bodies as JSON Lines and return a receipt row for every response."""
    load_id = next_load(lake, RAW_FORECASTS)
    progress = lake.progress(RAW_FORECASTS)
    with cached(with_response_metadata(responses)) as enriched:
        lines = enriched.filter("landed").select(to_single_line("body"))
        write_lines_by_size(lines, lake.loads(RAW_FORECASTS).load_path(load_id))
        receipt_path = lake.receipts(RAW_FORECASTS).load_path(load_id)
        receipt = store(enriched.select(*RESPONSE_RECEIPT_SCHEMA), receipt_path)
    id_bitmap = progress.read(_ID_BITMAP_SCHEMA).union(
        receipt.select(_bitmap_word_index(), _bitmap_mask())
    )
    progress.save(id_bitmap.groupBy("word").agg(bit_or("bits").alias("bits")), load_id)
    return receipt


def land_new_responses(lake: Lake, responses: DataFrame) -> None:
    """Ingest any responses not processed by a previous load.

    IDs are compared first to avoid reading or shuffling the bodies of older responses.
    """
    id_bitmap = lake.progress(RAW_FORECASTS).read(_ID_BITMAP_SCHEMA)
    ids = responses.select("doc_id", _bitmap_word_index()).join(
        id_bitmap, "word", "left"
    )
    is_new = zeroifnull("bits").bitwiseAND(_bitmap_mask()) == 0
    with cached(ids.filter(is_new).select("doc_id")) as new_ids:
        min_new_id = new_ids.agg(F.min("doc_id")).first()[0]
        if min_new_id is not None:
            candidates = responses.filter(col("doc_id") >= min_new_id)
            land_responses(lake, candidates.join(new_ids, "doc_id", "left_semi"))


def load_cursors(lake: Lake, sheet: str) -> DataFrame:
    """Return the sheet's last ingested row number for each workbook."""
    return lake.progress(RAW_SHEETS[sheet]).read(CURSOR_SCHEMA)


def rows_past_cursor(df: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return the rows after their workbook's cursor, treating a missing cursor as 0."""
    with_cursor = lookup_join(df, cursors, ["book_id"])
    return with_cursor.filter(col("row_no") > coalesce("last_row", lit(0))).drop(
        "last_row"
    )


def append_sheet_rows(
    lake: Lake,
    sheet: str,
    df: DataFrame,
    load_id: int,
    landed_at: datetime | None = None,
) -> bool:
    """Write sheet rows as JSON Lines and return whether a load was written.

    `landed_at` defaults to the current time. Empty input is skipped unless an interrupted load
    needs to be overwritten.
    """
    loads = lake.loads(RAW_SHEETS[sheet])
    if df.isEmpty() and not loads.has_begun(load_id):
        return False
    timestamp = wall_clock_literal(landed_at or datetime.now(UTC)).alias("landed_at")
    fields = [null_as_empty(col(name)).alias(name) for name in SHEET_FIELDS[sheet]]
    write_json(df.select(*SHEET_ROW_KEY, timestamp, *fields), loads.load_path(load_id))
    return True


def land_sheet(
    lake: Lake, sheet: str, df: DataFrame, landed_at: datetime | None = None
) -> DataFrame:
    """Append a sheet's new rows as JSON Lines, advance its cursors, and return those rows."""
    load_id = next_load(lake, RAW_SHEETS[sheet])
    new_rows = rows_past_cursor(df, load_cursors(lake, sheet))
    if append_sheet_rows(lake, sheet, new_rows, load_id, landed_at):
        return advance_cursors(lake, sheet, load_id)
    return df.select(*SHEET_ROW_KEY, *SHEET_FIELDS[sheet]).limit(0)


def advance_cursors(lake: Lake, sheet: str, load_id: int) -> DataFrame:
    """Advance the saved cursors past a load and return its rows.

    Cursors are derived from the written data because the source sheet may have grown since.
    """
    dataset = RAW_SHEETS[sheet]
    schema = {**SHEET_ROW_KEY, **string_columns(SHEET_FIELDS[sheet])}
    landed_rows = read_json(lake.spark, lake.loads(dataset).load_path(load_id), schema)
    by_workbook = (
        load_cursors(lake, sheet)
        .union(landed_rows.select(*SHEET_ROW_KEY))
        .groupBy("book_id")
    )
    lake.progress(dataset).save(
        by_workbook.agg(F.max("last_row").alias("last_row")), load_id
    )
    return landed_rows
