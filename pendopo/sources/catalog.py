"""Catalog helpers for external tables, whose data files the catalog doesn't manage."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from pendopo.schemas import Columns, to_ddl


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_schema(spark: SparkSession, schema: str, location: str) -> None:
    """Create a schema if it doesn't exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)} LOCATION {_quote_literal(location)}"
    )


@dataclass(frozen=True)
class ExternalTable:
    """An external table definition. Columns are resolved by name; undeclared ones are ignored."""

    schema: str
    name: str
    columns: Columns
    location: str
    file_format: str = "parquet"

    @property
    def full_name(self) -> str:
        return f"{_quote_identifier(self.schema)}.{_quote_identifier(self.name)}"

    def declare(self, spark: SparkSession) -> None:
        """Create the table, replacing any existing definition."""
        self.drop(spark)
        spark.sql(
            f"CREATE TABLE {self.full_name} ({to_ddl(self.columns)}) USING {self.file_format} "
            f"OPTIONS (recursiveFileLookup true) LOCATION {_quote_literal(self.location)}"
        )

    def drop(self, spark: SparkSession) -> None:
        """Drop the table if it exists, keeping its data files."""
        name = self.full_name
        if (
            spark.catalog.tableExists(name)
            and spark.catalog.getTable(name).tableType != "EXTERNAL"
        ):
            raise ValueError(f"{name} isn't external: dropping it could delete data")
        spark.sql(f"DROP TABLE IF EXISTS {name}")

    def refresh(self, spark: SparkSession) -> None:
        """Refresh the table's cached file listing, if the table exists."""
        if spark.catalog.tableExists(self.full_name):
            spark.catalog.refreshTable(self.full_name)
