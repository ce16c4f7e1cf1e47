"""Point-in-polygon district lookup and per-district traffic metrics.

Uses ray casting: a point is inside a polygon if an eastward ray from it crosses an odd number of edges.
Polygons have thousands of vertices, so a grid index is built first. Each cell stores the few edges that
pass through it and one parity bit for all other edges, whose contribution is constant within the cell.
Points are then matched to districts by a cell lookup, usually without testing any edges.
"""

import math
import sys

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.display import district_label
from tripstrata.functions.numbers import is_finite
from tripstrata.functions.times import event_hour
from tripstrata.operators.dashboard import has_coordinates, record_count, vehicle_count
from tripstrata.operators.joins import join_lookup, join_null_safe
from tripstrata.operators.quantiles import exact_median
from tripstrata.settings import get_parallelism
from tripstrata.sources.workspace import checkpoint_df

# Cap the number of grid cells so the grid can be broadcast, unless there are very many districts.
_CELL_BUDGET = 400_000
_MIN_CELLS_PER_DISTRICT = 64
# Finer cells leave fewer edges to test but take longer to build, so resolution scales with the point count.
_CELLS_PER_DISTRICT_SIDE = (8, 48)
_MIN_CELL_DEGREES = 1e-7

# True if the ray has an odd number of crossings with edge ``e`` of the point's cell and the
# edge chains east of the cell that end at ``e``.
_RAY_CROSSING_SQL = """
    ((e.y1 > latitude) != (e.y2 > latitude)
        AND longitude < e.x1 + (latitude - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1))
    != (((e.east1 > latitude) IS TRUE) != ((e.east2 > latitude) IS TRUE))
"""


def _polygon_edges(districts: DataFrame) -> DataFrame:
    """Return one row per edge of each valid polygon, closing the ring from the last vertex to the first."""
    rings = districts.filter(
        (F.size("boundary") >= 3)
        & F.forall(
            "boundary",
            lambda vertex: is_finite(vertex["longitude"])
            & is_finite(vertex["latitude"]),
        )
    )
    next_vertex = "boundary[(i + 1) % size(boundary)]"
    return rings.selectExpr(
        "district_id",
        "district_name",
        "inline(transform(boundary, (v, i) -> struct(v.longitude AS x1, v.latitude AS y1,"
        f" {next_vertex}.longitude AS x2, {next_vertex}.latitude AS y2)))",
    )


def _cell_size(edges: DataFrame, point_count: int) -> float:
    """Return the cell size in degrees: a fraction of the median district extent, subject to the cell budget."""
    polygon_stats = edges.groupBy("district_id").agg(
        F.expr("greatest(max(x1) - min(x1), max(y1) - min(y1)) AS extent"),
        F.expr(
            "(max(x1) - min(x1)) * (max(y1) - min(y1)) + sum(abs((x2 - x1) * (y2 - y1))) AS area"
        ),
        F.expr("sum(abs(x2 - x1) + abs(y2 - y1)) AS girth"),
    )
    district_count, median_extent, area, perimeter = polygon_stats.selectExpr(
        "count(*)", "percentile_approx(extent, 0.5)", "sum(area)", "sum(girth)"
    ).first()
    if not district_count:
        return 1.0
    budget = max(_CELL_BUDGET, district_count * _MIN_CELLS_PER_DISTRICT)
    min_per_side, max_per_side = _CELLS_PER_DISTRICT_SIDE
    cells_per_side = min(max(point_count**0.25, min_per_side), max_per_side)
    cell_size = max(
        _MIN_CELL_DEGREES,
        median_extent / cells_per_side,
        math.sqrt(area / budget),
        perimeter / budget,
    )
    return min(cell_size, sys.float_info.max)


def _build_district_grid(edges: DataFrame, cell_size_sql: str) -> DataFrame:
    """List the districts overlapping each cell, ordered by id, with their ``edges`` and ``odd`` parity bit.

    An edge east of the cell is crossed if exactly one of its endpoints is north of the point. For an
    endpoint in another grid row, that test is constant within the cell and is precomputed in ``odd``.
    Endpoints in the same row cancel out between consecutive edges, except where the chain meets one of
    the cell's own edges. That endpoint is stored with the cell's edge as ``east1`` or ``east2``.
    """
    edges = edges.repartition(
        get_parallelism(edges.sparkSession), "district_id"
    ).selectExpr(
        "*",
        *(
            f"floor(x{endpoint} / {cell_size_sql}) AS col{endpoint}"
            for endpoint in "12"
        ),
        *(
            f"floor(y{endpoint} / {cell_size_sql}) AS row{endpoint}"
            for endpoint in "12"
        ),
    )
    row_edges = edges.selectExpr(
        "*", "explode(sequence(row1, row2)) AS row", "least(col1, col2) AS west"
    ).withColumn("leaves_north", F.expr("(row1 > row) != (row2 > row)"))
    cell_edges = (
        row_edges.withColumn("col", F.expr("explode(sequence(col1, col2))"))
        .groupBy("district_id", "district_name", "row", "col")
        .agg(
            F.expr(
                "collect_list(struct(x1, y1, x2, y2,"
                " IF(row1 = row AND col1 > col, y1, NULL) AS east1,"
                " IF(row2 = row AND col2 > col, y2, NULL) AS east2)) AS edges"
            ),
            F.expr("count_if(leaves_north AND west = col) AS flips"),
        )
    )
    # Scanline fill, east to west: cells up to the next one with edges are all inside or all outside.
    scanline_window = Window.partitionBy("district_id", "row").orderBy(F.desc("col"))
    cells = (
        cell_edges.withColumns(
            {
                "passed": F.sum("flips").over(scanline_window),
                "next_col": F.lead("col").over(scanline_window),
            }
        )
        .withColumn(
            "cell",
            F.expr("explode(sequence(col, IF(passed % 2 = 1, next_col + 1, col)))"),
        )
        .selectExpr(
            "row",
            "cell AS col",
            "struct(district_id, district_name, cell < col OR (passed - flips) % 2 = 1 AS odd,"
            " IF(cell = col, edges, array()) AS edges) AS entry",
        )
    )
    return cells.groupBy("row", "col").agg(
        F.sort_array(F.collect_list("entry")).alias("districts"),
        F.expr("sum(1 + size(entry.edges)) AS entries"),
    )


def with_district(
    points: DataFrame, districts: DataFrame, point_count: int
) -> DataFrame:
    """Add the id (``district_id``) and name (``district``) of the district containing each point.

    Polygons are planar rings of longitude/latitude vertices. Overlaps resolve to the lowest id, and
    polygons with fewer than three vertices or a non-finite coordinate are ignored. ``point_count``
    may be an estimate; it only determines the grid resolution.
    """
    edges = _polygon_edges(districts)
    cell_size_sql = f"{_cell_size(edges, point_count)!r}D"
    grid = checkpoint_df(_build_district_grid(edges, cell_size_sql))
    entry_count = grid.agg(F.sum("entries")).first()[0] or 0

    has_position = is_finite("latitude") & is_finite("longitude")
    points_with_cell = points.withColumns(
        {
            "row": F.when(has_position, F.expr(f"floor(latitude / {cell_size_sql})")),
            "col": F.expr(f"floor(longitude / {cell_size_sql})"),
        }
    )
    district_sql = f"get(filter(districts, d -> aggregate(d.edges, d.odd, (odd, e) -> odd != ({_RAY_CROSSING_SQL}))), 0)"
    return (
        join_lookup(
            points_with_cell, grid.drop("entries"), ["row", "col"], "left", entry_count
        )
        .withColumn("district", F.expr(district_sql))
        .select(
            *points.columns,
            "district.district_id",
            F.col("district.district_name").alias("district"),
        )
    )


def assign_districts(points: DataFrame, districts: DataFrame) -> DataFrame:
    """Set each point's ``district_name`` from the district polygons and add ``district_id``."""
    enriched = with_district(points.drop("district_id"), districts, points.count())
    return enriched.withColumn("district_name", district_label("district")).drop(
        "district"
    )


def district_hourly_speed(points: DataFrame, districts: DataFrame) -> DataFrame:
    """Compute point and vehicle counts and mean and exact median speed per district and UTC hour of day.

    Points outside all districts are reported under a null ``district_id``.
    """
    keys = ["district_id", "event_hour"]
    valid_points = has_coordinates(points).filter(
        F.col("event_time").isNotNull() & is_finite("speed")
    )
    enriched = with_district(valid_points, districts, points.count())
    readings = checkpoint_df(
        enriched.select(
            "district_id", event_hour().alias("event_hour"), "vehicle_id", "speed"
        )
    )
    totals = readings.groupBy(*keys).agg(
        record_count(), vehicle_count(), F.avg("speed").alias("mean_speed")
    )
    return join_null_safe(
        totals, exact_median(readings, keys, F.col("speed"), "median_speed"), keys
    )
