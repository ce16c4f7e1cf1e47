"""Access to a directory of input tables, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripstrata import schemas
from tripstrata.operators.layers import filter_valid_events
from tripstrata.sources.tables import Lake, Table, read_layer
from tripstrata.sources.workspace import new_workspace

TABLE_SCHEMAS = {
    "trip_records": schemas.TRIP_RECORD,
    "trip_csv": schemas.TRIP_LINE,
    "gps_raw": schemas.MESSAGE,
    "bronze_events": schemas.BRONZE,
    "gps_points": schemas.SERVING,
    "districts": schemas.DISTRICT,
    "search_sites": schemas.SITE,
    "dashboard_filters": schemas.SAVED_FILTER,
}


@dataclass(frozen=True)
class DataFolder:
    spark: SparkSession
    path: str

    def table(self, name: str) -> Table:
        return Table(f"{self.path.rstrip('/')}/{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return read_layer(self.spark, self.table(name), TABLE_SCHEMAS[name])

    def silver(self) -> DataFrame:
        return filter_valid_events(self.read("bronze_events"))

    def points(self) -> DataFrame:
        return self.read("gps_points")

    def workspace(self, name: str) -> Lake:
        """Create an empty workspace for a query's intermediate and output tables."""
        return Lake(new_workspace(self.spark, name))
