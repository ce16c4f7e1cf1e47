"""K-nearest-neighbour search for vehicles around each site, with no distance limit or cross join."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions import geodesy
from tripstrata.operators.joins import join_lookup
from tripstrata.operators.layers import filter_valid_coordinates, filter_valid_events
from tripstrata.operators.ordering import top_n_per_group
from tripstrata.sources.workspace import checkpoint_df

# A cell at level n spans 180 / 2^n degrees: from 1,250 km down to 19 m.
_LEVEL_STEP = 4
_LEVELS = (4, 8, 12, 16, 20)
_FIRST_CHECKED_LEVEL = 12
_TARGET_CANDIDATES_PER_SITE = 1000


def get_latest_positions(points: DataFrame) -> DataFrame:
    """Return the latest valid point for each vehicle, breaking ties by highest id."""
    latest = F.max(F.struct("event_time", "id", "latitude", "longitude")).alias(
        "latest"
    )
    return (
        filter_valid_events(points)
        .groupBy("vehicle_id")
        .agg(latest)
        .select("vehicle_id", "latest.*")
    )


def _grid_cell(level: int) -> dict[str, Column]:
    grid_height = 1 << level
    return {
        "row": F.expr(
            f"least(floor((latitude + 90) / 180 * {grid_height}), {grid_height - 1})"
        ),
        "col": F.expr(
            f"least(floor((longitude + 180) / 180 * {grid_height}), {2 * grid_height - 1})"
        ),
    }


def _refine_candidate_cells(
    candidates: DataFrame,
    positions: DataFrame,
    level: int,
    limit: int,
    distance_to_centre: Column,
) -> DataFrame:
    """Subdivide each site's candidate cells, keeping those that may contain one of its nearest vehicles.

    Accumulating cells in order of maximum distance until they contain ``limit`` vehicles gives an
    upper bound. Cells whose minimum distance exceeds that bound are pruned.
    """
    cell_degrees = 180 / (1 << level)
    half_diagonal = (
        geodesy.MAX_CURVATURE_RADIUS * math.radians(cell_degrees) / math.sqrt(2)
    )
    cells = (
        positions.withColumns(_grid_cell(level))
        .groupBy("row", "col")
        .agg(F.count("*").alias("vehicles"))
        .selectExpr(
            "*",
            f"shiftright(row, {_LEVEL_STEP}) AS parent_row",
            f"shiftright(col, {_LEVEL_STEP}) AS parent_col",
            f"(row + 0.5D) * {cell_degrees!r}D - 90 AS latitude",
            f"(col + 0.5D) * {cell_degrees!r}D - 180 AS longitude",
        )
    )
    parent_cells = candidates.selectExpr(
        "site_id", "site", "row AS parent_row", "col AS parent_col"
    )
    distance_margin = half_diagonal + geodesy.short_distance_error(F.col("to_centre"))
    site_cell_pairs = (
        parent_cells.join(cells, ["parent_row", "parent_col"])
        .withColumn("to_centre", distance_to_centre)
        .withColumns(
            {
                "near": F.col("to_centre") - distance_margin,
                "far": F.col("to_centre") + distance_margin,
            }
        )
    )
    site_window = Window.partitionBy("site_id")
    has_enough_vehicles = F.sum("vehicles").over(site_window.orderBy("far")) >= limit
    return (
        site_cell_pairs.withColumn(
            "bound", F.min(F.when(has_enough_vehicles, F.col("far"))).over(site_window)
        )
        .filter("bound IS NULL OR near <= bound")
        .select("site_id", "site", "row", "col", "vehicles")
    )


def nearest_vehicles(points: DataFrame, sites: DataFrame, limit: int = 5) -> DataFrame:
    """Return the vehicles nearest to each site by latest position, breaking ties by lowest vehicle id.

    All sites traverse a hierarchical grid of vehicle counts together, until few candidates remain
    for exact distance calculation.
    """
    positions = checkpoint_df(get_latest_positions(points).drop("event_time"))
    candidates = filter_valid_coordinates(sites).select(
        "site_id",
        geodesy.position().alias("site"),
        F.lit(0).alias("row"),
        F.explode(F.expr("array(0, 1)")).alias("col"),
    )
    distance_to_centre = geodesy.short_distance(F.col("site"), geodesy.position())
    for level in _LEVELS:
        candidates = _refine_candidate_cells(
            candidates, positions, level, limit, distance_to_centre
        )
        if level >= _FIRST_CHECKED_LEVEL:
            candidates = checkpoint_df(candidates)
            cell_count, vehicle_count, site_count = candidates.agg(
                F.count("*"), F.sum("vehicles"), F.approx_count_distinct("site_id")
            ).first()
            if (vehicle_count or 0) <= site_count * max(
                _TARGET_CANDIDATES_PER_SITE, 4 * limit
            ):
                break
    # Among vehicles with identical coordinates, only the first `limit` by id can rank for any site.
    pruned_positions = top_n_per_group(
        positions, ["latitude", "longitude"], ["vehicle_id"], limit
    ).drop("row_rank")
    candidate_pairs = join_lookup(
        pruned_positions.withColumns(_grid_cell(level)),
        candidates.drop("vehicles"),
        ["row", "col"],
        "inner",
        cell_count,
    )
    distances = candidate_pairs.select(
        "site_id",
        "vehicle_id",
        "id",
        geodesy.distance(F.col("site"), geodesy.position()).alias("distance_m"),
    )
    nearest_df = top_n_per_group(
        distances, ["site_id"], ["distance_m", "vehicle_id"], limit
    )
    return nearest_df.select("site_id", "row_rank", "vehicle_id", "id", "distance_m")
