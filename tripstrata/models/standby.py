"""Choose vehicle standby positions as the k-means centroids of all pickups in the service area.

Finding good centroids takes hundreds of iterations, so k-means runs on a fine grid of point counts,
with several random restarts in parallel. Only the best result is then validated against the raw
points and refined if necessary, which usually takes a single pass.
"""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.sources.workspace import checkpoint_df

# Pickle the k-means function by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GRID_SIDE = 256
_CELLS_PER_CENTRE = 8
_REFINEMENT_FACTOR = 16
_MAX_GRID_SCALE = 2.0**60
_MAX_PASSES = 500
_KMEANS_RESTARTS = 8
_KMEANS_MAX_ITERATIONS = 100

Centre = tuple[float, float]


@dataclass(frozen=True)
class Area:
    south: float
    north: float
    west: float
    east: float


SERVICE_AREA = Area(south=20.5, north=22.5, west=105.5, east=107.0)


def _aggregate_to_grid(points: DataFrame, area: Area, count: int) -> DataFrame:
    """Aggregate points into grid cells, returning each cell's mean position and ``weight``.

    The grid starts at a fixed resolution and is refined only while too few cells are occupied for
    ``count`` centroids, so its size does not depend on the number of points.
    """
    scale = _GRID_SIDE / max(area.north - area.south, area.east - area.west)
    while True:
        y = F.floor((F.col("latitude") - area.south) * scale).alias("y")
        x = F.floor((F.col("longitude") - area.west) * scale).alias("x")
        cells = checkpoint_df(
            points.groupBy(y, x).agg(
                F.avg("latitude").alias("latitude"),
                F.avg("longitude").alias("longitude"),
                F.count("*").alias("weight"),
                F.expr(
                    "min(latitude) < max(latitude) OR min(longitude) < max(longitude) AS is_mixed"
                ),
            )
        )
        occupied_count, mixed_count = cells.agg(
            F.count("*"), F.count_if("is_mixed")
        ).first()
        if (
            occupied_count >= _CELLS_PER_CENTRE * count
            or not mixed_count
            or scale > _MAX_GRID_SCALE
        ):
            return cells.drop("is_mixed")
        scale *= _REFINEMENT_FACTOR


def _run_weighted_kmeans(cells: pa.Table, count: int) -> pa.Table:
    """Run weighted k-means once on the grid cells, using greedy k-means++ initialization."""
    cells = cells.sort_by([("y", "ascending"), ("x", "ascending")])
    rng = np.random.default_rng(cells["start"][0].as_py())
    latitude, longitude, weight = (
        cells[name].to_numpy() for name in ("latitude", "longitude", "weight")
    )

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return (latitude - centroids[:, :1]) ** 2 + (longitude - centroids[:, 1:]) ** 2

    positions = np.column_stack([latitude, longitude])
    centroids = positions[rng.choice(len(positions), 1, p=weight / weight.sum())]
    min_sq_dists = squared_distances(centroids)[0]
    while len(centroids) < count and min_sq_dists.any():
        candidates = positions[
            rng.choice(
                len(positions), 5, p=min_sq_dists * weight / (min_sq_dists @ weight)
            )
        ]
        candidate_sq_dists = np.minimum(min_sq_dists, squared_distances(candidates))
        best_index = np.argmin((candidate_sq_dists * weight).sum(axis=1))
        centroids, min_sq_dists = (
            np.vstack([centroids, candidates[best_index]]),
            candidate_sq_dists[best_index],
        )
    for _ in range(_KMEANS_MAX_ITERATIONS):
        labels = squared_distances(centroids).argmin(axis=0)
        cluster_weights, *sums = (
            np.bincount(labels, weight * v, len(centroids))
            for v in (1, latitude, longitude)
        )
        means = np.column_stack(sums) / np.maximum(cluster_weights, 1)[:, None]
        if not cluster_weights.all() or np.allclose(
            means, centroids, rtol=0, atol=1e-7
        ):
            break
        centroids = means
    cost = (squared_distances(centroids).min(axis=0) * weight).sum()
    return pa.table({"cost": [cost], "centres": [centroids.tolist()]})


def _assign(points: DataFrame, centroids: list[Centre]) -> DataFrame:
    """Assign points to the nearest centroid; return each non-empty cluster's size, mean and farthest point."""
    sq_dists_sql = ", ".join(
        f"(latitude - {y!r}D) * (latitude - {y!r}D) + (longitude - {x!r}D) * (longitude - {x!r}D)"
        for y, x in centroids
    )
    with_distances = points.withColumn(
        "gaps", F.expr(f"array({sq_dists_sql})")
    ).withColumn("gap", F.array_min("gaps"))
    return with_distances.groupBy(
        F.expr("int(array_position(gaps, gap)) AS cluster_no")
    ).agg(
        F.count("*").alias("point_count"),
        F.struct(F.avg("latitude"), F.avg("longitude")).alias("mean"),
        F.struct(
            F.max("gap"), F.max_by("latitude", "gap"), F.max_by("longitude", "gap")
        ).alias("farthest"),
    )


def choose_standby_positions(
    points: DataFrame,
    count: int = 20,
    area: Area = SERVICE_AREA,
    tolerance: float = 0.002,
) -> DataFrame:
    """Return ``count`` centroids and their cluster sizes, or one per distinct position if there are fewer.

    Distances are Euclidean, in degrees. Each centroid is within ``tolerance`` of its cluster mean,
    and ``cluster_no`` is assigned by ascending latitude, then longitude.
    """
    points = points.select("latitude", "longitude").filter(
        F.col("latitude").between(area.south, area.north)
        & F.col("longitude").between(area.west, area.east)
    )
    seeded_cells = _aggregate_to_grid(points, area, count).withColumn(
        "start", F.expr(f"explode(sequence(1, {_KMEANS_RESTARTS}))")
    )
    runs = (
        seeded_cells.repartition(_KMEANS_RESTARTS, "start")
        .groupBy("start")
        .applyInArrow(
            lambda cells: _run_weighted_kmeans(cells, count),
            "cost double, centres array<array<double>>",
        )
    )
    best_run = runs.orderBy("cost", "centres").first()
    if best_run is None:
        return points.selectExpr(
            "0 AS cluster_no", "latitude", "longitude", "0L AS point_count"
        )

    centroids = sorted(map(tuple, best_run["centres"]))
    for _ in range(_MAX_PASSES):
        clusters = checkpoint_df(_assign(points, centroids))
        stats = clusters.collect()
        shifts = (
            np.hypot(*np.subtract(row["mean"], centroids[row["cluster_no"] - 1]))
            for row in stats
        )
        if len(stats) == len(centroids) and max(shifts) <= tolerance:
            break
        # Reinitialize empty clusters at the points farthest from their assigned centroids.
        outliers = sorted((row["farthest"] for row in stats), reverse=True)[
            : len(centroids) - len(stats)
        ]
        centroids = sorted(
            {tuple(row["mean"]) for row in stats} | {point[1:] for point in outliers}
        )
    else:
        raise RuntimeError(
            f"The centres still moved by more than {tolerance} after {_MAX_PASSES} passes."
        )
    latitudes, longitudes = (F.lit(list(values)) for values in zip(*centroids))
    return clusters.select(
        "cluster_no",
        F.element_at(latitudes, F.col("cluster_no")).alias("latitude"),
        F.element_at(longitudes, F.col("cluster_no")).alias("longitude"),
        "point_count",
    )
