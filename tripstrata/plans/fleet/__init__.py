"""Queries on vehicle movement and activity over time."""

from pyspark.sql import DataFrame, SparkSession

from tripstrata.jobs import sharing
from tripstrata.jobs.layers import build_vehicle_sketches
from tripstrata.operators import activity, duties, estimates, tracks
from tripstrata.plans.data_folder import DataFolder
from tripstrata.sources.geojson import read_tracks
from tripstrata.sources.tables import read_layer


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions that a vehicle could not have reached from its previous position."""
    return tracks.position_jumps(DataFolder(spark, data_dir).points())


def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the distance between consecutive positions per vehicle and day."""
    return tracks.vehicle_daily_distance(DataFolder(spark, data_dir).points())


def site_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's visits to the saved sites, with entry and exit times."""
    data = DataFolder(spark, data_dir)
    return tracks.site_visits(data.points(), data.read("search_sites"))


def speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive speed readings above 50 for each vehicle."""
    return tracks.speeding_episodes(DataFolder(spark, data_dir).points())


def rolling_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's rolling mean speed over a trailing one-hour window."""
    return tracks.rolling_speed(DataFolder(spark, data_dir).points())


def resample_speed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each vehicle's speed to 15-minute intervals, filling gaps within each day."""
    return tracks.resample_speed_series(DataFolder(spark, data_dir).points())


def vehicle_busy_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time spent on trips per vehicle and day, counting overlapping intervals once."""
    return activity.vehicle_busy_time(DataFolder(spark, data_dir).silver())


def active_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active trips and vehicles at five-minute intervals."""
    return activity.active_trips(DataFolder(spark, data_dir).silver())


def approx_vehicle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicle counts per day and trailing week from stored daily sketches."""
    data = DataFolder(spark, data_dir)
    sketches = data.workspace("sketches").table("vehicles")
    build_vehicle_sketches(spark, data.table("bronze_events"), sketches)
    return estimates.trailing_vehicle_counts(read_layer(spark, sketches))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile speed per vehicle."""
    return estimates.approx_speed_quantiles(DataFolder(spark, data_dir).points())


def minimum_fleet_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all trips to the fewest duties, with no empty moves between zones and no waits over 30 minutes."""
    return duties.assign_min_fleet_duties(
        DataFolder(spark, data_dir).read("trip_records")
    )


def export_vehicle_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily vehicle tracks as GeoJSON, simplified with a 0.005-degree tolerance, and read them back."""
    data = DataFolder(spark, data_dir)
    output_dir = data.workspace("tracks").folder("geojson")
    sharing.export_vehicle_tracks(spark, data.table("gps_points"), output_dir)
    return read_tracks(spark, output_dir)
