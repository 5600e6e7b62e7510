"""Erase PII (names and addresses) for receptions past the retention cutoff.

PII is erased from the raw loads, which feed all downstream layers, so a rebuild cannot restore it.
All rows and non-PII fields are preserved, so facts are unaffected.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, from_json, lit, to_json, when

from pendopo.functions.json_text import STRICT_JSON
from pendopo.layers.current import PERSON_KEY
from pendopo.layers.landing import RAW_SHEETS
from pendopo.operators.joins import lookup_join
from pendopo.operators.projection import with_costly_columns
from pendopo.plans.derived import Run
from pendopo.plans.refresh import IncompleteInputError, run_jobs
from pendopo.schemas import (
    GUEST_SHEET,
    INVITATION_SHEET,
    SHEET_FIELDS,
    SHEET_ROW_KEY,
    to_struct_ddl,
    string_columns,
)
from pendopo.sources.files import read_json, read_lines
from pendopo.sources.lake import Lake, get_layer
from pendopo.sources.loads import load_number

# Downstream datasets that contain PII from each sheet's raw folder.
PII_DATASETS = {
    GUEST_SHEET: ("bronze_guests", "silver_guests", "gold_dim_guests"),
    INVITATION_SHEET: (
        "bronze_invitations",
        "silver_invitations",
        "gold_dim_invitations",
    ),
}
PII_JOBS = [dataset for datasets in PII_DATASETS.values() for dataset in datasets]


def erase_expired_pii(context: Run, receptions: DataFrame, cutoff: date) -> None:
    """Erase PII from raw, bronze, silver and gold for receptions held before `cutoff`.

    Falls back to a row's landing date if its workbook has no reception date. Only loads containing
    expired PII are rewritten. Rerun after an interruption. Copies outside the lake, such as
    published versions and streaming tables, are not modified.
    """
    lake = context.lake
    with lake.sole_writer() as lease:
        for sheet, raw_dataset in RAW_SHEETS.items():
            if lake.version(raw_dataset) is None:
                raise IncompleteInputError(
                    f"{raw_dataset} is missing or half written; refresh it first"
                )
            lines = read_lines(lake.spark, lake.path(raw_dataset)).withColumn(
                "load", load_number()
            )
            expired = _with_erased_pii(lines, sheet, receptions, cutoff).filter(
                "erased IS NOT NULL"
            )
            for (load_id,) in expired.select("load").distinct().collect():
                lines = read_lines(
                    lake.spark, lake.loads(raw_dataset).load_path(load_id)
                )
                redacted = _with_erased_pii(lines, sheet, receptions, cutoff)
                lease.check()
                lake.rewrite_load(
                    raw_dataset, load_id, redacted.select(coalesce("erased", "line"))
                )
        run_jobs(context, PII_JOBS, lease)


def count_stored_pii(lake: Lake) -> DataFrame:
    """Count rows by layer, sheet, name and address, without normalising the stored values."""
    layer_dfs = []
    for sheet, raw_dataset in RAW_SHEETS.items():
        datasets = {
            raw_dataset: read_json(
                lake.spark, lake.path(raw_dataset), string_columns(PERSON_KEY)
            )
        }
        datasets |= {dataset: lake.read(dataset) for dataset in PII_DATASETS[sheet]}
        layer_dfs += [
            df.select(
                lit(get_layer(name)).alias("layer"),
                lit(sheet).alias("sheet"),
                *PERSON_KEY,
            )
            for name, df in datasets.items()
        ]
    stored_pii = reduce(DataFrame.union, layer_dfs)
    return stored_pii.groupBy(*stored_pii.columns).agg(count("*").alias("row_count"))


def _with_erased_pii(
    lines: DataFrame, sheet: str, receptions: DataFrame, cutoff: date
) -> DataFrame:
    """Add `erased`: the redacted JSON line for expired rows that still contain PII, else null."""
    schema = {**SHEET_ROW_KEY, **string_columns(["landed_at", *SHEET_FIELDS[sheet]])}
    record = col("record")
    parse_expr = from_json("line", to_struct_ddl(schema), STRICT_JSON)
    parsed = with_costly_columns(lines, {"record": parse_expr})
    reception_dates = receptions.select("book_id", "held_on")
    with_dates = lookup_join(
        parsed.withColumn("book_id", record["book_id"]), reception_dates, ["book_id"]
    )
    is_expired = coalesce("held_on", record["landed_at"].try_cast("date")) < cutoff
    has_pii = coalesce(*[record[name] for name in PERSON_KEY]).isNotNull()
    redacted_json = to_json(record.dropFields(*PERSON_KEY))
    return with_dates.withColumn("erased", when(is_expired & has_pii, redacted_json))
