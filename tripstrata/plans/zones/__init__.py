"""Queries on trips between the region's zones."""

from pyspark.sql import DataFrame, SparkSession

from tripstrata.jobs import sharing
from tripstrata.operators import estimates, rebalancing, repairs, zones
from tripstrata.plans.data_folder import DataFolder
from tripstrata.sources.tables import read_layer


def zone_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, typical duration and fare, and rank for each origin-destination zone pair."""
    return zones.zone_flow_matrix(DataFolder(spark, data_dir).silver())


def zone_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pickups and drop-offs per zone and hour to show vehicle surpluses and deficits."""
    return zones.zone_hourly_balance(DataFolder(spark, data_dir).silver())


def zone_waiting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vehicle waiting times between a drop-off and the next pickup, per drop-off zone."""
    return zones.zone_waiting_times(DataFolder(spark, data_dir).read("trip_records"))


def infer_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing pickup zones for trips with coordinates."""
    return repairs.infer_pickup_zones(DataFolder(spark, data_dir).read("trip_records"))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest travel times between zones, including pairs with no direct trips."""
    return zones.zone_travel_times(DataFolder(spark, data_dir).silver())


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stationary distribution of vehicles over zones from the observed flows."""
    return zones.zone_flow_rank(DataFolder(spark, data_dir).silver())


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that account for at least 0.1% of all trips."""
    return estimates.frequent_routes(DataFolder(spark, data_dir).silver())


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose fare per mile is an outlier for their pickup zone."""
    return zones.fare_outliers(DataFolder(spark, data_dir).read("trip_records"))


def release_anonymous_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export anonymized trip metrics at the finest location and time grain with at least five vehicles per group."""
    data = DataFolder(spark, data_dir)
    target = data.workspace("release").table("trips")
    sharing.release_anonymous_trips(spark, data.table("trip_records"), target)
    return read_layer(spark, target)


def plan_empty_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each day's shortest empty moves to rebalance vehicles from surplus zones to deficit zones."""
    return rebalancing.plan_empty_moves(
        DataFolder(spark, data_dir).read("trip_records")
    )
