"""Plans for loading, validating, repairing and indexing the serving table."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata import schemas
from tripstrata.jobs import dashboard, indexes, layers
from tripstrata.operators.blocks import (
    BLOCK_COLUMN,
    UNASSIGNED_BLOCK,
    with_vehicle_block_stats,
)
from tripstrata.operators.dashboard import filter_speed
from tripstrata.operators.serving import geometry_changes
from tripstrata.plans.data_folder import DataFolder
from tripstrata.sources.tables import Lake, Table, overwrite_layer, read_layer

# Config keys for the JDBC round trip. Spark redacts settings whose key contains "url" or "password".
JDBC_URL = "spark.tripstrata.jdbc.url"
JDBC_TABLE = "spark.tripstrata.jdbc.table"
JDBC_PROPERTIES = {
    name: f"spark.tripstrata.jdbc.{name}" for name in ("user", "password", "driver")
}

ROUND_TRIP_SPEED_RANGE = (20.0, 60.0)


def _copy_points_table(data: DataFolder, lake: Lake) -> Table:
    overwrite_layer(data.points(), lake.table("points"))
    return lake.table("points")


def inspect_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of the serving table and its first five rows."""
    return dashboard.inspect_table(
        spark, DataFolder(spark, data_dir).table("gps_points")
    )


def explore_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a serving table preview and all points, as stored, within 1,000 metres of the default centre."""
    data = DataFolder(spark, data_dir)
    return dashboard.explore_serving_table(
        spark, data.table("gps_points"), data.workspace("explore").table("hits")
    )


def index_points_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the serving table into 64 spatial blocks and return each point's block and its bounding box."""
    data = DataFolder(spark, data_dir)
    target = data.workspace("places").table("points")
    indexes.index_points_by_place(spark, data.table("gps_points"), target)
    with_bounds = indexes.read_blocks(spark, target).join(
        F.broadcast(indexes.read_index(spark, target)), BLOCK_COLUMN
    )
    return with_bounds.select(
        "id", "latitude", "longitude", BLOCK_COLUMN, "south", "north", "west", "east"
    )


def index_points_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the serving table into 64 blocks by vehicle and return each point's block and vehicle statistics."""
    data = DataFolder(spark, data_dir)
    target = data.workspace("vehicles").table("points")
    indexes.index_points_by_vehicle(spark, data.table("gps_points"), target)
    points = indexes.read_blocks(spark, target).select(
        "id", "vehicle_id", "event_time", "speed", BLOCK_COLUMN
    )
    with_stats = with_vehicle_block_stats(points)
    return with_stats.select(
        *points.columns, "vehicle_rows", "vehicle_blocks", "first_time", "last_time"
    )


def extend_spatial_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a spatial index on the lower half of the ID range, extend it with the rest and return all points.

    ``is_added`` indicates whether a point is in a newly added block; it is null for points without coordinates.
    """
    data = DataFolder(spark, data_dir)
    lake = data.workspace("extension")
    initial_points = lake.table("earlier")
    target = lake.table("points")
    midpoint_id = data.points().selectExpr("min(id) DIV 2 + max(id) DIV 2").scalar()
    overwrite_layer(data.points().filter(F.col("id") <= midpoint_id), initial_points)
    indexes.index_points_by_place(spark, initial_points, target)
    max_initial_block = (
        indexes.read_index(spark, target).agg(F.max(BLOCK_COLUMN)).first()[0]
        or UNASSIGNED_BLOCK
    )
    indexes.extend_place_index(spark, data.table("gps_points"), target)
    is_added = F.when(
        F.col(BLOCK_COLUMN) != UNASSIGNED_BLOCK, F.col(BLOCK_COLUMN) > max_initial_block
    ).alias("is_added")
    return indexes.read_blocks(spark, target).select(
        "id", *schemas.POINT_COLUMNS, is_added
    )


def nearest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 200 points nearest to the default centre using a spatial index on the serving table."""
    data = DataFolder(spark, data_dir)
    target = data.workspace("nearest").table("points")
    indexes.index_points_by_place(spark, data.table("gps_points"), target)
    return dashboard.nearest_points(spark, target)
