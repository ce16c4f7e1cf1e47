"""Radius searches around a single centre or many saved sites."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions import cubes, geodesy
from tripstrata.functions.numbers import is_finite
from tripstrata.operators.columns import with_computed_once
from tripstrata.operators.dashboard import (
    latest_records,
    rank_newest_first,
    newest_first_order,
)
from tripstrata.operators.joins import join_lookup
from tripstrata.operators.layers import filter_valid_coordinates
from tripstrata.operators.ordering import top_n_per_group, top_n_rows
from tripstrata.schemas import POINT_COLUMNS

# Search form defaults: centre (latitude, longitude), radius and row limit.
DEFAULT_CENTRE = (21.0, 106.6)
DEFAULT_METRES = 1000.0
DEFAULT_LIMIT = 200


def points_within_radius(
    points: DataFrame,
    latitude: float,
    longitude: float,
    radius_m: float,
    columns: Sequence[str] = ("id", *POINT_COLUMNS),
) -> DataFrame:
    """Return all points within the radius, with their ``distance_m``. The stored geometry is not used."""
    centre = geodesy.position(F.lit(float(longitude)), F.lit(float(latitude)))
    distance = geodesy.distance(geodesy.position(), centre, at_most=radius_m)
    candidates = points.filter(geodesy.bounding_box(latitude, longitude, radius_m))
    distances_df = with_computed_once(
        candidates.select(*columns), "distance_m", distance
    )
    return distances_df.filter(F.col("distance_m") <= radius_m)


def radius_search(
    points: DataFrame,
    latitude: float = DEFAULT_CENTRE[0],
    longitude: float = DEFAULT_CENTRE[1],
    radius_m: float = DEFAULT_METRES,
    limit: int | None = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the latest points within the radius with their ``row_rank``, or all if ``limit`` is None."""
    matches = points_within_radius(points, latitude, longitude, radius_m)
    return (
        rank_newest_first(matches).select("row_rank", *POINT_COLUMNS)
        if limit is None
        else latest_records(matches, limit)
    )


def radius_for_count(
    points: DataFrame, latitude: float, longitude: float, count: int
) -> float:
    """Return a radius in metres covering ``count`` points with valid coordinates, or all if there are fewer.

    Any ``count`` points give such a radius, so candidates are selected by a cheap approximation and
    exact distances are computed only for them.
    """
    approx_distance = geodesy.approx_degrees_to_box(
        latitude, longitude, "latitude", "latitude", "longitude", "longitude"
    )
    candidates = (
        filter_valid_coordinates(points)
        .select("latitude", "longitude")
        .orderBy(approx_distance)
        .limit(count)
    )
    centre = geodesy.position(F.lit(float(longitude)), F.lit(float(latitude)))
    return (
        candidates.agg(F.max(geodesy.distance(geodesy.position(), centre))).first()[0]
        or 0.0
    ) + 0.01


def nearest_within_radius(
    points: DataFrame, latitude: float, longitude: float, radius_m: float, count: int
) -> DataFrame:
    """Return the ``count`` nearest points within the radius, with ``distance_m`` and ``row_rank``; ``id`` breaks ties."""
    return top_n_rows(
        points_within_radius(points, latitude, longitude, radius_m),
        ["distance_m", "id"],
        count,
    )


class SiteIndex:
    """Spatial index of saved sites, keyed by the grid cubes that each site's radius overlaps.

    Each site is indexed at a grid level suited to its radius, so it covers few cubes regardless of
    size. A point probes its containing cube at each level in use.
    """

    _FINEST_EDGE = 2 * cubes.MIN_CUBE_EDGE
    _GROWTH = 8

    def __init__(self, sites: DataFrame):
        valid_sites = filter_valid_coordinates(sites).filter(
            is_finite("radius_m") & (F.col("radius_m") >= 0)
        )
        padded_radius_sql = f"least(radius_m, {2 * geodesy.EQUATORIAL_RADIUS}D) + 0.01D"
        # A cube edge is at least half the padded radius, so a circle spans at most five cubes per axis.
        level_sql = f"greatest(0, ceil(log({self._GROWTH}, ({padded_radius_sql}) / {2 * self._FINEST_EDGE}D)))"
        edge_sql = f"({self._FINEST_EDGE}D * pow({self._GROWTH}, level))"
        indexed_sites = valid_sites.withColumns(
            {
                "reach": F.expr(padded_radius_sql),
                "level": F.expr(level_sql),
                **geodesy.cartesian(),
            }
        )
        indexed_sites = indexed_sites.withColumns(
            {
                i: cubes.cube_indexes_in_range(axis, "reach", edge_sql)
                for axis, i in zip("xyz", "ijk")
            }
        )
        self._cover_rows, self._levels, self._largest_radius = indexed_sites.selectExpr(
            "coalesce(sum(size(i) * size(j) * size(k)), 0)",
            "collect_set(level)",
            "coalesce(max(radius_m), 0)",
        ).first()

        for index_col in "ijk":
            indexed_sites = indexed_sites.withColumn(index_col, F.explode(index_col))
        # A geodesic bends no more than the tightest circle of curvature, so a shorter chord guarantees a match.
        diameter_sql = f"{2 * geodesy.MIN_CURVATURE_RADIUS!r}D"
        self._cover = indexed_sites.selectExpr(
            f"{cubes.cube_key('i', 'j', 'k', 'level')} AS cube",
            "site_id",
            *(
                f"{name} AS site_{name}"
                for name in ("x", "y", "z", "latitude", "longitude")
            ),
            "radius_m AS site_radius",
            "pow(reach, 2) AS site_outer",
            f"pow({diameter_sql} * sin(least(radius_m / {diameter_sql}, pi() / 2)), 2) AS site_inner",
        )

    def join(self, points: DataFrame) -> DataFrame:
        """Join each point to every site whose radius contains it, adding ``site_id``. Supports streaming."""
        cube_keys = (
            cubes.containing_cube_key(self._FINEST_EDGE * self._GROWTH**level, level)
            for level in sorted(self._levels) or [0]
        )
        probes = (
            filter_valid_coordinates(points)
            .withColumns(geodesy.cartesian())
            .withColumn("cube", F.explode(F.array(*cube_keys)))
        )
        squared_chord = cubes.squared_chord("", "site_")
        distance = geodesy.distance(
            geodesy.position(),
            geodesy.position("site_longitude", "site_latitude"),
            at_most=self._largest_radius,
        )
        is_within_radius = (
            F.when(squared_chord > F.col("site_outer"), False)
            .when(squared_chord < F.col("site_inner"), True)
            .otherwise(distance <= F.col("site_radius"))
        )
        candidate_pairs = join_lookup(
            probes, self._cover, ["cube"], "inner", self._cover_rows
        )
        return candidate_pairs.filter(is_within_radius).select(
            *points.columns, "site_id"
        )


def batch_radius_search(
    points: DataFrame, sites: DataFrame, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return each site's latest matches with their ``row_rank``, and its ``hit_count`` before the limit.

    Counting in a separate scan lets each task keep only its top matches before the shuffle.
    """
    matches = SiteIndex(sites).join(
        points.select("id", "vehicle_id", "event_time", "latitude", "longitude")
    )
    matches = matches.select("site_id", "id", "vehicle_id", "event_time")
    match_counts = matches.groupBy("site_id").agg(F.count("*").alias("hit_count"))
    latest_matches = top_n_per_group(matches, ["site_id"], newest_first_order(), limit)
    return latest_matches.join(match_counts, "site_id").select(
        "site_id", "row_rank", "id", "vehicle_id", "event_time", "hit_count"
    )
