"""Queries for the dashboard panels, using the default filters unless stated otherwise."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripstrata import schemas
from tripstrata.jobs import dashboard as jobs
from tripstrata.operators import dashboard as panels
from tripstrata.operators.dashboard import Selection
from tripstrata.operators.ordering import number_in_file_order
from tripstrata.plans.data_folder import DataFolder
from tripstrata.sources.csv_files import read_csv
from tripstrata.sources.tables import read_layer

LARGEST_FLEET = "FLEET01"
FLEET_WEEK = Selection(LARGEST_FLEET, 30.0, 50.0, date(2025, 2, 10), date(2025, 2, 16))
REPORT_FORTNIGHT = Selection(None, 20.0, 60.0, date(2025, 2, 10), date(2025, 2, 23))


def _load_filtered_points(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    return panels.filter_points(DataFolder(spark, data_dir).points(), selection)


def load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the points that have coordinates, with a fallback district label."""
    return panels.load_points(DataFolder(spark, data_dir).points())


def filter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one week of the largest fleet's points with speeds from 30 to 50."""
    return _load_filtered_points(spark, data_dir, FLEET_WEEK)


def vehicle_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selectable vehicle ids in ascending order."""
    return panels.vehicle_options(load_points(spark, data_dir))


def filter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds of the speed and date filters."""
    return panels.filter_bounds(load_points(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four dashboard KPIs."""
    return panels.kpi_summary(_load_filtered_points(spark, data_dir))


def speed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points in 30 equal-width speed bins."""
    return panels.speed_histogram(_load_filtered_points(spark, data_dir))


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points per hour of day."""
    return panels.hourly_counts(_load_filtered_points(spark, data_dir))


def top_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten vehicles with the most points."""
    return panels.top_vehicles(_load_filtered_points(spark, data_dir))


def latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 points."""
    return panels.latest_records(_load_filtered_points(spark, data_dir))


def speed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speed time series for the largest fleet."""
    return panels.speed_series(_load_filtered_points(spark, data_dir), LARGEST_FLEET)


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 2,000 points for the map, with tooltip text."""
    return panels.map_points(_load_filtered_points(spark, data_dir))


def newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all points that have coordinates from newest to oldest."""
    points = load_points(spark, data_dir).select("id", "vehicle_id", "event_time")
    return panels.rank_newest_first(points).select("row_rank", *points.columns)


def saved_filter_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for each saved filter."""
    filters = DataFolder(spark, data_dir).read("dashboard_filters")
    return panels.saved_filter_kpis(_load_filtered_points(spark, data_dir), filters)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the KPI cube by vehicle and date, including rollups over each, and read it back."""
    data = DataFolder(spark, data_dir)
    target = data.workspace("cube").table("cube")
    jobs.build_dashboard_cube(spark, data.table("gps_points"), target)
    return read_layer(spark, target)


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh for speeds from 20 to 60 over two weeks, and return its KPIs and chart data."""
    data = DataFolder(spark, data_dir)
    workspace = data.workspace("dashboard")
    jobs.refresh_dashboard(spark, data.table("gps_points"), workspace, REPORT_FORTNIGHT)
    return jobs.flatten_report_metrics(spark, workspace)


def export_points_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all displayed points to CSV and read them back with row numbers in file order."""
    data = DataFolder(spark, data_dir)
    export_dir = data.workspace("export").folder("points")
    jobs.export_points_csv(spark, data.table("gps_points"), export_dir)
    exported = number_in_file_order(read_csv(spark, export_dir, schemas.LABELLED_POINT))
    return exported.select("row_rank", *schemas.LABELLED_POINT.names)
