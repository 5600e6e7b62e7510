"""Readers for the lake's input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pendopo.schemas import GUEST_SHEET, INPUT_SCHEMAS, INVITATION_SHEET, to_ddl

# Input tables that can be used directly as a lake's bronze datasets.
BRONZE_TABLES = {
    "bronze_weather": "forecast_rows",
    "bronze_guests": "guest_rows",
    "bronze_invitations": "invitation_rows",
}


@dataclass(frozen=True)
class Inputs:
    """A directory of input tables, each stored as a `<name>.parquet` file or directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(
            self.path(name)
        )

    @property
    def forecast_docs(self) -> DataFrame:
        """Forecast service responses, one row per fetch."""
        return self.read("forecast_docs")

    @property
    def forecast_rows(self) -> DataFrame:
        """Bronze weather data from earlier loads, one row per reading and load."""
        return self.read("forecast_rows")

    @property
    def guest_rows(self) -> DataFrame:
        """Raw guest book rows; may contain duplicate deliveries of a sheet row."""
        return self.read("guest_rows")

    @property
    def invitation_rows(self) -> DataFrame:
        """Raw invitation rows; may contain duplicate deliveries of a sheet row."""
        return self.read("invitation_rows")

    @property
    def sheet_cursors(self) -> DataFrame:
        """The high-water mark of each sheet: the last row known to have been ingested."""
        return self.read("sheet_cursors")

    @property
    def landed_lines(self) -> DataFrame:
        """Raw JSON lines from both sheets."""
        return self.read("landed_lines")

    @property
    def receptions(self) -> DataFrame:
        """The reception date and venue for each workbook."""
        return self.read("receptions")

    def live_sheet(self, sheet: str) -> DataFrame:
        """Read the current contents of a sheet across all open workbooks."""
        return self.read(
            {GUEST_SHEET: "guest_sheet", INVITATION_SHEET: "invitation_sheet"}[sheet]
        )

    def landed_rows(self, sheet: str) -> DataFrame:
        """Read `guest_rows` or `invitation_rows` by sheet name."""
        return self.read(
            {GUEST_SHEET: "guest_rows", INVITATION_SHEET: "invitation_rows"}[sheet]
        )
