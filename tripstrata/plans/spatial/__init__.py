"""Spatial queries on GPS points."""

from pyspark.sql import DataFrame, SparkSession

from tripstrata.jobs import dashboard
from tripstrata.models.standby import choose_standby_positions
from tripstrata.operators import districts, encounters, maps, nearest, radius
from tripstrata.plans.data_folder import DataFolder

WIDE_SEARCH_RADIUS_METRES = 25_000.0


def radius_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 200 points within 1,000 metres of the default centre."""
    return dashboard.radius_search(
        spark, DataFolder(spark, data_dir).table("gps_points")
    )


def points_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points within 25 km of the default centre, with their distances."""
    points = DataFolder(spark, data_dir).points()
    return radius.points_within_radius(
        points, *radius.DEFAULT_CENTRE, WIDE_SEARCH_RADIUS_METRES
    )


def batch_radius_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 200 points within each saved site's radius."""
    data = DataFolder(spark, data_dir)
    return radius.batch_radius_search(data.points(), data.read("search_sites"))


def nearest_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five vehicles nearest to each saved site by last known position."""
    data = DataFolder(spark, data_dir)
    return nearest.nearest_vehicles(data.points(), data.read("search_sites"))


def nearby_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other vehicles that reported within 500 metres and five minutes of each point."""
    return encounters.count_nearby_vehicles(DataFolder(spark, data_dir).points())


def district_hourly_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point count, vehicle count, and mean and median speed per district and hour of day."""
    data = DataFolder(spark, data_dir)
    return districts.district_hourly_speed(data.points(), data.read("districts"))


def map_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point count and mean speed per map tile at four zoom levels."""
    return maps.map_density_grid(DataFolder(spark, data_dir).points())


def sample_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of up to 50 points per map cell, so sparse areas stay visible."""
    return maps.sample_map_points(DataFolder(spark, data_dir).points())


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dense map cells into hotspots of arbitrary shape."""
    return maps.hotspot_regions(DataFolder(spark, data_dir).points())


def standby_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose 20 standby positions close to pickup locations."""
    return choose_standby_positions(DataFolder(spark, data_dir).points())
