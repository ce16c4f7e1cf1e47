"""Jobs that build the dashboard's datasets as tables that any front end can render."""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata import schemas
from tripstrata.functions.geodesy import Area
from tripstrata.jobs.indexes import read_area, read_nearest_blocks, read_vehicle
from tripstrata.operators import dashboard, radius
from tripstrata.operators.dashboard import Selection
from tripstrata.settings import MAX_BROADCAST_ROWS
from tripstrata.sources.csv_files import write_ordered_csv
from tripstrata.sources.database import Database, scan_jdbc
from tripstrata.sources.tables import (
    Lake,
    Table,
    overwrite_layer,
    read_for_rebuild,
    read_layer,
    require_disjoint_paths,
)
from tripstrata.sources.workspace import checkpoint_df, run_concurrently

log = logging.getLogger(__name__)

PointSource = Table | Database


def read_served(spark: SparkSession, source: PointSource, *outputs: str) -> DataFrame:
    """Read the serving table from a database or from a path, which must not overlap any of the ``outputs``."""
    if isinstance(source, Database):
        return scan_jdbc(spark, source)
    require_disjoint_paths(spark, source.path, *outputs)
    return read_layer(spark, source, schemas.SERVING)


def _read_selected_points(
    serving_df: DataFrame, source: PointSource, selection: Selection
) -> DataFrame:
    """Return the points that match the filters, pruning blocks if the source is indexed by vehicle."""
    if isinstance(source, Table) and selection.vehicle_id is not None:
        date_range = (
            (selection.date_from, selection.date_to)
            if selection.date_from and selection.date_to
            else ()
        )
        serving_df = read_vehicle(
            serving_df.sparkSession, source, selection.vehicle_id, *date_range
        ).rows
    return dashboard.filter_points(serving_df, selection)


def _read_area(
    spark: SparkSession, source: PointSource, area: Area, target: Table | None
) -> DataFrame:
    """Read the points in an area, pruning blocks if the source has a spatial index."""
    serving_df = read_served(spark, source, *([target.path] if target else []))
    return (
        read_area(spark, source, area).rows
        if isinstance(source, Table)
        else serving_df.filter(area.holds())
    )


def _materialize_result(rows: DataFrame, target: Table | None) -> DataFrame:
    if target is None:
        return rows
    overwrite_layer(rows, target)
    return read_layer(rows.sparkSession, target, rows.schema)


def refresh_dashboard(
    spark: SparkSession,
    source: PointSource,
    report: Lake,
    selection: Selection = Selection(),
    table_rows: int = 100,
) -> None:
    """Write one table per dashboard panel for the given filter selection.

    The serving table is scanned four times: for the filter controls, the KPIs and counts, the speed histogram
    and the latest points. If a vehicle is selected, its points are checkpointed and reused for the last three.
    """
    serving_df = read_served(spark, source, report.root)
    filtered_df = _read_selected_points(serving_df, source, selection).drop(
        "district_name"
    )
    if selection.vehicle_id is not None:
        filtered_df = checkpoint_df(filtered_df)
    extremes_df, hourly_stats, latest_df = run_concurrently(
        spark,
        lambda: checkpoint_df(
            dashboard.vehicle_extremes(dashboard.load_points(serving_df))
        ),
        lambda: dashboard.VehicleHourlyStats(filtered_df),
        lambda: dashboard.get_latest_panel_points(filtered_df, table_rows),
    )
    if extremes_df.isEmpty():
        log.warning(
            "The serving table has no located points yet, so the panels will be empty."
        )

    def build_speed_series() -> DataFrame:
        # With no vehicle selected, clear the panel so it does not show stale data from an earlier selection.
        if selection.vehicle_id is None:
            return filtered_df.limit(0).selectExpr(
                "id AS row_rank", "event_time", "speed"
            )
        return dashboard.speed_series(filtered_df, selection.vehicle_id)

    panel_builders: dict[str, Callable[[], DataFrame]] = {
        "vehicle_options": lambda: dashboard.vehicle_options(extremes_df),
        "filter_bounds": lambda: dashboard.filter_bounds(extremes_df),
        "kpi_summary": hourly_stats.kpi_summary,
        "speed_histogram": lambda: dashboard.speed_histogram(
            filtered_df, extremes=hourly_stats.speed_extremes()
        ),
        "hourly_counts": hourly_stats.hourly_counts,
        "top_vehicles": hourly_stats.top_vehicles,
        "latest_records": lambda: dashboard.latest_records(latest_df, table_rows),
        "map_points": lambda: dashboard.map_points(latest_df),
        "speed_series": build_speed_series,
    }

    def write_panel(panel: str) -> None:
        overwrite_layer(panel_builders[panel](), report.table(panel))

    run_concurrently(spark, *(partial(write_panel, panel) for panel in panel_builders))
    log.info("Refreshed the dashboard in %s", report.root)


def flatten_report_metrics(spark: SparkSession, report: Lake) -> DataFrame:
    """Combine a saved report's KPIs and chart data in long format, with one amount per panel and label."""
    kpi_df = read_layer(spark, report.table("kpi_summary")).selectExpr(
        "'kpi' AS panel",
        "stack(3, 'records', double(record_count), 'vehicles', double(vehicle_count),"
        " 'mean_speed', mean_speed) AS (label, amount)",
    )
    chart_dfs = (
        read_layer(spark, report.table(table_name)).select(
            F.lit(panel),
            F.col(label_col).cast("string"),
            F.col("record_count").cast("double"),
        )
        for panel, table_name, label_col in (
            ("hour", "hourly_counts", "event_hour"),
            ("top_vehicle", "top_vehicles", "vehicle_id"),
            ("speed_bin", "speed_histogram", "bin"),
        )
    )
    return reduce(lambda acc, df: acc.union(df), chart_dfs, kpi_df)


def export_points_csv(
    spark: SparkSession,
    source: PointSource,
    csv_folder: str,
    selection: Selection = Selection(),
) -> None:
    """Export all points that match the filters as CSV, newest first when the files are read in name order."""
    filtered_df = _read_selected_points(
        read_served(spark, source, csv_folder), source, selection
    )
    write_ordered_csv(filtered_df, dashboard.newest_first_order(), csv_folder)


def build_dashboard_cube(spark: SparkSession, source: Table, target: Table) -> None:
    """Rebuild the cube of KPIs by vehicle and date, including totals across all vehicles and all dates."""
    serving_df = read_for_rebuild(spark, source, schemas.SERVING, target)
    overwrite_layer(
        dashboard.dashboard_cube(dashboard.filter_points(serving_df)), target
    )


def radius_search(
    spark: SparkSession,
    source: PointSource,
    latitude: float = radius.DEFAULT_CENTRE[0],
    longitude: float = radius.DEFAULT_CENTRE[1],
    metres: float = radius.DEFAULT_METRES,
    limit: int | None = radius.DEFAULT_LIMIT,
    target: Table | None = None,
) -> DataFrame:
    """Find the latest points within a radius in metres, and write them to ``target`` if given."""
    candidates_df = _read_area(
        spark, source, Area.around(latitude, longitude, metres), target
    )
    hits_df = checkpoint_df(
        radius.radius_search(candidates_df, latitude, longitude, metres, limit)
    )
    log.info(
        "Found %d points within %g m of (%g, %g)",
        hits_df.count(),
        metres,
        latitude,
        longitude,
    )
    if target:
        overwrite_layer(hits_df, target)
    return hits_df


def nearest_points(
    spark: SparkSession,
    source: PointSource,
    latitude: float = radius.DEFAULT_CENTRE[0],
    longitude: float = radius.DEFAULT_CENTRE[1],
    count: int = radius.DEFAULT_LIMIT,
    target: Table | None = None,
) -> DataFrame:
    """Find the ``count`` points nearest to a centre, at any distance, and write them to ``target`` if given.

    Useful when a radius search returns no rows. On a spatially indexed table, the nearest blocks determine
    a radius guaranteed to contain enough points, and only the blocks within that radius are scanned.
    """
    if not 1 <= count <= max(MAX_BROADCAST_ROWS.get(spark), radius.DEFAULT_LIMIT):
        raise ValueError(
            f"Ask for 1 to {MAX_BROADCAST_ROWS.key} points; explore_serving_table stores any number."
        )
    serving_df = read_served(spark, source)
    if isinstance(source, Table):
        serving_df = read_nearest_blocks(spark, source, latitude, longitude, count).rows
    metres = radius.radius_for_count(serving_df, latitude, longitude, count)
    candidates_df = _read_area(
        spark, source, Area.around(latitude, longitude, metres), target
    )
    return _materialize_result(
        radius.nearest_within_radius(candidates_df, latitude, longitude, metres, count),
        target,
    )


def inspect_table(
    spark: SparkSession, source: PointSource, limit: int = 5
) -> DataFrame:
    """Sanity-check a load by counting the serving table's rows and previewing the first few."""
    return dashboard.inspect_table(read_served(spark, source), limit)


def explore_serving_table(
    spark: SparkSession,
    source: PointSource,
    target: Table,
    latitude: float = radius.DEFAULT_CENTRE[0],
    longitude: float = radius.DEFAULT_CENTRE[1],
    metres: float = radius.DEFAULT_METRES,
) -> DataFrame:
    """Preview the serving table and overwrite ``target`` with every point within a radius, keeping all columns.

    The result has two sections. In ``preview``, ``row_rank`` is ordered by id and ``total_rows`` is the serving
    table's row count. In ``hit``, rows are ranked newest first and ``total_rows`` is the number of hits.
    """
    candidates_df = _read_area(
        spark, source, Area.around(latitude, longitude, metres), target
    )
    in_radius_df = radius.points_within_radius(
        candidates_df, latitude, longitude, metres, schemas.SERVING.names
    )
    overwrite_layer(dashboard.rank_newest_first(checkpoint_df(in_radius_df)), target)
    hits_df = read_layer(spark, target, schemas.SEARCH_HITS)
    log.info(
        "Stored %d points within %g m of (%g, %g)",
        hit_count := hits_df.count(),
        metres,
        latitude,
        longitude,
    )
    preview_df = inspect_table(spark, source).withColumn(
        "row_rank", F.expr("bigint(row_number() OVER (ORDER BY id))")
    )
    preview_df, hits_df = (
        df.select(
            F.lit(section).alias("section"),
            "row_rank",
            *schemas.SERVING.names,
            "total_rows",
        )
        for section, df in (
            ("preview", preview_df),
            ("hit", hits_df.withColumn("total_rows", F.lit(hit_count))),
        )
    )
    return preview_df.union(hits_df)


def area_search(
    spark: SparkSession, source: PointSource, area: Area, target: Table | None = None
) -> DataFrame:
    """Find all points in a latitude/longitude bounding box, and write them to ``target`` if given."""
    return _materialize_result(_read_area(spark, source, area, target), target)


def vehicle_speed_series(
    spark: SparkSession,
    source: Table,
    vehicle_id: str,
    date_from: date | None = None,
    date_to: date | None = None,
    target: Table | None = None,
) -> DataFrame:
    """Return a vehicle's speeds, oldest first, and write them to ``target`` if given. Both dates are optional."""
    require_disjoint_paths(spark, source.path, *([target.path] if target else []))
    points_df = dashboard.filter_points(
        read_vehicle(spark, source, vehicle_id, date_from, date_to).rows
    )
    return _materialize_result(dashboard.speed_series(points_df, vehicle_id), target)
