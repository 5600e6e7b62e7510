"""Bucket expressions for keyed tables, so that a load scans only the partitions for its keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, floor, lit, pmod

# Workbook IDs are sequential, so workbooks that are active at the same time span few buckets.
# A full bucket holds about two million rows.
BOOKS_PER_BUCKET = 1 << 14
ROWS_PER_BUCKET = 1 << 21

# Regencies are hashed into buckets. One bucket per regency would create tiny weekly partitions.
REGENCY_BUCKETS = 32


def by_workbook() -> Column:
    return floor(col("book_id") / BOOKS_PER_BUCKET)


def by_sheet_row() -> Column:
    """Bucket like `by_workbook`, but also split very large workbooks by row range."""
    return concat_ws("_", by_workbook(), floor(col("row_no") / ROWS_PER_BUCKET))


def by_regency() -> Column:
    return pmod(F.hash("provinsi", "kabupaten"), lit(REGENCY_BUCKETS))
