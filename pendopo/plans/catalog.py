"""The `bronze`, `silver` and `gold` SQL schemas queried by analysts and dashboards."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct, try_sum

from pendopo.schemas import (
    DATASET_SCHEMAS,
    FORECAST_FIELDS,
    GIFT_FINANCE_SCHEMA,
    Columns,
    string_columns,
)
from pendopo.sources.catalog import ExternalTable, create_schema
from pendopo.sources.lake import Lake, get_layer


def _move_column_before(columns: Columns, name: str, before: str) -> Columns:
    order = [other for other in columns if other != name]
    order.insert(order.index(before), name)
    return {column: columns[column] for column in order}


# Schema -> table name -> backing dataset.
TABLES = {
    "bronze": {
        "tamu": "raw_guests",
        "undangan": "raw_invitations",
        "cuaca": "bronze_weather",
    },
    "silver": {
        "undangan": "silver_invitations",
        "tamu": "silver_guests",
        "lokasi": "silver_locations",
        "cuaca": "silver_weather",
    },
    "gold": {
        "dim_time": "gold_calendar",
        "dim_kalender": "gold_calendar",
        "cuaca": "gold_dim_weather",
        "lokasi": "gold_dim_locations",
        "tamu": "gold_dim_guests",
        "undangan": "gold_dim_invitations",
        "fact_kehadiran": "gold_attendance",
        "fact_grafik_kehadiran_perjam": "gold_hourly_arrivals",
        "fact_keuangan": "gold_gift_finance",
        "fact_cuaca_harian": "gold_daily_weather",
    },
}

# Tables use the dataset schema unless dashboards expect different columns or a different order.
_DECLARED_COLUMNS = {
    **DATASET_SCHEMAS,
    "raw_guests": DATASET_SCHEMAS["bronze_guests"],
    "raw_invitations": DATASET_SCHEMAS["bronze_invitations"],
    "bronze_weather": string_columns(FORECAST_FIELDS),
    "silver_guests": _move_column_before(
        DATASET_SCHEMAS["silver_guests"], "kode_tamu", "kode_undangan"
    ),
    "gold_dim_guests": _move_column_before(
        DATASET_SCHEMAS["gold_dim_guests"], "kode_tamu", "kode_undangan"
    ),
    "gold_gift_finance": _move_column_before(
        GIFT_FINANCE_SCHEMA, "total_nominal_perempuan", "total_amplop_perempuan"
    ),
}


def get_tables(lake: Lake, schema: str) -> dict[str, ExternalTable]:
    return {
        name: ExternalTable(
            schema,
            name,
            _DECLARED_COLUMNS[dataset],
            lake.path(dataset),
            file_format="json" if get_layer(dataset) == "raw" else "parquet",
        )
        for name, dataset in TABLES[schema].items()
    }


def declare_schema(lake: Lake, schema: str) -> list[ExternalTable]:
    """Create the schema if needed, then drop and recreate its tables. Data files are preserved."""
    create_schema(lake.spark, schema, f"{lake.root}/schemas/{schema}")
    tables = list(get_tables(lake, schema).values())
    for table in tables:
        table.declare(lake.spark)
    return tables


def refresh_tables(lake: Lake, dataset: str) -> None:
    """Refresh the catalog tables backed by `dataset` so that they pick up its new files."""
    for schema in TABLES:
        for table in get_tables(lake, schema).values():
            if table.location == lake.path(dataset):
                table.refresh(lake.spark)


def describe_tables(spark: SparkSession, tables: Iterable[ExternalTable]) -> DataFrame:
    """Profile catalog tables: each column's position, type, counts and, for integers, sum."""
    return reduce(DataFrame.union, [_describe(spark, table) for table in tables])


def _describe(spark: SparkSession, table: ExternalTable) -> DataFrame:
    df = spark.table(table.full_name)
    null_int = lit(None).cast("int")
    column_stats = [
        struct(
            lit(table.name).alias("table_name"),
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            lit(dtype).alias("data_type"),
            count("*").alias("row_count"),
            count(name).alias("filled_count"),
            try_sum(name if dtype in ("int", "bigint") else null_int).alias("total"),
        )
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
