"""Map aggregations and samples for datasets too large to render point by point."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.numbers import finite_or_null
from tripstrata.operators.dashboard import record_count
from tripstrata.operators.graphs import connected_components
from tripstrata.operators.layers import filter_valid_coordinates
from tripstrata.operators.ordering import top_n_per_group
from tripstrata.sources.workspace import checkpoint_df

_CELL_KEYS = ("cell_y", "cell_x")
_MAX_MERCATOR_LATITUDE = 85.0


def _grid_cell(cells_per_degree: int) -> dict[str, Column]:
    return {
        "cell_y": F.floor(F.col("latitude") * cells_per_degree).cast("int"),
        "cell_x": F.floor(F.col("longitude") * cells_per_degree).cast("int"),
    }


def map_density_grid(
    points: DataFrame, zooms: Sequence[int] = (9, 10, 12, 14)
) -> DataFrame:
    """Return the point count and mean finite speed per non-empty Web Mercator tile at each zoom level.

    Points are aggregated only at the highest zoom level; lower levels are rolled up from its tiles.
    """
    max_zoom = max(zooms)
    tiles_per_axis = 1 << max_zoom
    tiles = (
        filter_valid_coordinates(points)
        .filter(
            F.col("latitude").between(-_MAX_MERCATOR_LATITUDE, _MAX_MERCATOR_LATITUDE)
        )
        .groupBy(
            F.expr(
                f"int(least({tiles_per_axis - 1}, floor((longitude + 180) / 360 * {tiles_per_axis}))) AS x"
            ),
            F.expr(
                f"int(floor((1 - asinh(tan(radians(latitude))) / pi()) / 2 * {tiles_per_axis})) AS y"
            ),
        )
        .agg(
            record_count(),
            F.sum(finite_or_null("speed")).alias("speed_sum"),
            F.count(finite_or_null("speed")).alias("speed_count"),
        )
    )
    return (
        tiles.withColumn("zoom", F.explode(F.lit(sorted(set(zooms)))))
        .groupBy(
            "zoom",
            F.expr(f"shiftright(x, {max_zoom} - zoom) AS tile_x"),
            F.expr(f"shiftright(y, {max_zoom} - zoom) AS tile_y"),
        )
        .agg(
            F.sum("record_count").alias("record_count"),
            F.try_divide(F.sum("speed_sum"), F.sum("speed_count")).alias("mean_speed"),
        )
    )


def sample_map_points(
    points: DataFrame, per_cell: int = 50, cells_per_degree: int = 20
) -> DataFrame:
    """Sample up to ``per_cell`` points per grid cell, each weighted by the number of points it represents.

    Selecting the points with the smallest id hashes makes the sample uniform and independent of
    the table's physical layout.
    """
    gridded_points = filter_valid_coordinates(points).withColumns(
        _grid_cell(cells_per_degree)
    )
    gridded_points = gridded_points.select(
        "id", *_CELL_KEYS, "latitude", "longitude", "speed"
    )
    weights = gridded_points.groupBy(*_CELL_KEYS).agg(
        F.expr(f"count(*) / least(count(*), {per_cell}) AS weight")
    )
    sampled_points = top_n_per_group(
        gridded_points, _CELL_KEYS, [F.xxhash64("id"), "id"], per_cell
    )
    return sampled_points.join(weights, list(_CELL_KEYS)).select(
        *gridded_points.columns, "weight"
    )


def hotspot_regions(
    points: DataFrame,
    cells_per_degree: int = 200,
    min_rows: int = 3,
    max_dense_cells: int = 10_000,
) -> DataFrame:
    """Cluster adjacent dense grid cells into hotspots and return each dense cell with its hotspot.

    A dense cell has at least ``min_rows`` points and at least ``1 / max_dense_cells`` of all points, which
    caps the number of dense cells. A hotspot is identified by its first cell, ordered by row then column.
    """
    cell_counts = checkpoint_df(
        filter_valid_coordinates(points)
        .withColumns(_grid_cell(cells_per_degree))
        .groupBy(*_CELL_KEYS)
        .agg(record_count())
    )
    total_count = cell_counts.agg(F.sum("record_count")).first()[0] or 0
    # Node ids are in row-major order, so a cell's neighbours are at fixed offsets from its id.
    row_stride = 1 << 32
    dense_cells = cell_counts.filter(
        F.col("record_count") >= max(min_rows, math.ceil(total_count / max_dense_cells))
    ).withColumn("node", F.expr(f"cell_y * {row_stride}L + cell_x"))
    neighbours_sql = ", ".join(
        f"node + {offset}L"
        for offset in (0, 1, row_stride - 1, row_stride, row_stride + 1)
    )
    edges = dense_cells.selectExpr(
        "node AS source", f"explode(array({neighbours_sql})) AS target"
    ).join(dense_cells.selectExpr("node AS target"), "target", "semi")
    labelled_cells = checkpoint_df(
        dense_cells.join(connected_components(edges), "node")
    )
    hotspots = labelled_cells.groupBy("component").agg(
        F.min_by("cell_y", "node").alias("hotspot_y"),
        F.min_by("cell_x", "node").alias("hotspot_x"),
        F.count("*").alias("hotspot_cells"),
        F.sum("record_count").alias("hotspot_records"),
    )
    return labelled_cells.join(hotspots, "component").drop("component", "node")
