"""Points and distances on the WGS84 spheroid.

A spherical model has up to 0.56% error, enough to change radius search results. Distances up to
250 km, nearly all in practice, use a closed form that is accurate to a millimetre and compiles to
plain JVM code. Longer distances use an iterative method that also converges for antipodal points.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstrata.functions.numbers import as_column
from tripstrata.schemas import GEOMETRY

# The WGS84 spheroid and the SRID of its coordinates.
EQUATORIAL_RADIUS = 6_378_137.0
FLATTENING = 1 / 298.257223563
SRID = 4326

POLAR_RADIUS = EQUATORIAL_RADIUS * (1 - FLATTENING)
ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)
MEAN_RADIUS = (2 * EQUATORIAL_RADIUS + POLAR_RADIUS) / 3

# Curvature is highest along a meridian at the equator and lowest at the poles.
MIN_CURVATURE_RADIUS = POLAR_RADIUS**2 / EQUATORIAL_RADIUS
MAX_CURVATURE_RADIUS = EQUATORIAL_RADIUS**2 / POLAR_RADIUS

SHORT_LINE_METRES = 250_000.0


def make_point(longitude: Column | str, latitude: Column | str) -> Column:
    """Build a point struct with x as longitude, or null if a coordinate is null, NaN or out of range."""
    x = as_column(longitude).cast("double")
    y = as_column(latitude).cast("double")
    point = F.struct(x.alias("x"), y.alias("y"), F.lit(SRID).alias("srid")).cast(
        GEOMETRY
    )
    return F.when(x.between(-180.0, 180.0) & y.between(-90.0, 90.0), point)


def position(
    longitude: Column | str = "longitude", latitude: Column | str = "latitude"
) -> Column:
    """Build a point struct from already validated coordinates. Cheaper than ``make_point``."""
    return F.struct(as_column(longitude).alias("x"), as_column(latitude).alias("y"))


def _meridian_coordinates(latitude_radians: Column) -> tuple[Column, Column]:
    """Return a point's distance from the polar axis and its height above the equatorial plane."""
    sin_lat = F.sin(latitude_radians)
    normal_radius = EQUATORIAL_RADIUS / F.sqrt(
        1.0 - ECCENTRICITY_SQUARED * sin_lat * sin_lat
    )
    return (
        normal_radius * F.cos(latitude_radians),
        normal_radius * (1 - ECCENTRICITY_SQUARED) * sin_lat,
    )


def cartesian() -> dict[str, Column]:
    """Convert ``latitude`` and ``longitude`` to earth-centred (ECEF) ``x``, ``y`` and ``z`` in metres.

    A grid over these coordinates needs no special handling for the poles or the antimeridian.
    """
    axis_distance, z = _meridian_coordinates(F.radians("latitude"))
    longitude = F.radians("longitude")
    return {
        "x": axis_distance * F.cos(longitude),
        "y": axis_distance * F.sin(longitude),
        "z": z,
    }


def short_distance(a: Column, b: Column) -> Column:
    """Approximate the distance in metres from the chord length and the angle between surface normals.

    Accurate to a millimetre up to ``SHORT_LINE_METRES``, and to ``short_distance_error`` beyond that.
    """
    lat_a = F.radians(a["y"])
    lat_b = F.radians(b["y"])
    (axis_a, z_a), (axis_b, z_b) = _meridian_coordinates(lat_a), _meridian_coordinates(
        lat_b
    )
    lon_haversine = F.pow(F.sin(F.radians(a["x"] - b["x"]) * 0.5), 2.0)
    chord = F.sqrt(
        F.pow(axis_a - axis_b, 2.0)
        + F.pow(z_a - z_b, 2.0)
        + 4.0 * axis_a * axis_b * lon_haversine
    )
    haversine = (
        F.pow(F.sin((lat_a - lat_b) * 0.5), 2.0)
        + F.cos(lat_a) * F.cos(lat_b) * lon_haversine
    )
    # The lower bound avoids division by zero for identical points.
    sin_half_angle = F.sqrt(F.least(F.greatest(haversine, F.lit(1e-30)), F.lit(1.0)))
    return chord * F.asin(sin_half_angle) / sin_half_angle


def short_distance_error(metres: Column) -> Column:
    """Return an upper bound on the error of a ``short_distance`` result."""
    return 0.001 + 60_000.0 * F.pow(metres / 2e7, 3.0)


def _let(name: str, body: str, **fields: str) -> str:
    """Build SQL that evaluates ``fields`` once and binds them to the struct ``name`` within ``body``."""
    members = ", ".join(f"{value} AS {field}" for field, value in fields.items())
    return f"transform(array(struct({members})), {name} -> {body})[0]"


def _geodesic_sql(azimuth: str, result_sql: str) -> str:
    """Build SQL that evaluates ``result_sql`` for the geodesic leaving the first point at ``azimuth``.

    The ``arc`` struct describes the geodesic on the auxiliary sphere, up to the second point's latitude.
    """
    arc_sql = _let(
        "arc",
        result_sql,
        sigma="atan2(e.sin2, g.north2) + atan2(e.sin1, g.north1)",
        omega="atan2(g.east * e.sin2, g.north2) + atan2(g.east * e.sin1, g.north1)",
        middle="cos(atan2(e.sin2, g.north2) - atan2(e.sin1, g.north1))",
        tilt="1 - g.east * g.east",
    )
    return _let(
        "g",
        arc_sql,
        east=f"sin({azimuth}) * e.cos1",
        north1=f"cos({azimuth}) * e.cos1",
        north2=f"sqrt(pow(cos({azimuth}) * e.cos1, 2) + greatest(0D, e.cos2 * e.cos2 - e.cos1 * e.cos1))",
    )


def _long_distance_sql() -> str:
    """Build a SQL lambda that computes the geodesic distance in metres for a pair of points.

    Uses Vincenty's (1975) series but not his iteration, which fails for nearly antipodal points.
    With the points arranged as in Karney, "Algorithms for geodesics" (2013), longitude increases
    monotonically with azimuth, so a few Newton steps solve for it, with bisection as a fallback.
    """
    f = f"{FLATTENING!r}D"
    longitude_residual = _let(
        "c",
        f"arc.omega - e.span - (1 - c.k) * {f} * g.east * (arc.sigma + c.k * sin(arc.sigma)"
        " * (arc.middle + c.k * cos(arc.sigma) * (2 * arc.middle * arc.middle - 1)))",
        k=f"{f} / 16 * arc.tilt * (4 + {f} * (4 - 3 * arc.tilt))",
    )
    series = _let(
        "s",
        f"{POLAR_RADIUS!r}D * s.a * (arc.sigma - s.b * sin(arc.sigma) * (arc.middle + s.b / 4"
        " * (cos(arc.sigma) * (2 * arc.middle * arc.middle - 1) - s.b / 6 * arc.middle"
        " * (4 * pow(sin(arc.sigma), 2) - 3) * (4 * arc.middle * arc.middle - 3))))",
        a="1 + u.k / 16384 * (4096 + u.k * (u.k * (320 - 175 * u.k) - 768))",
        b="u.k / 1024 * (256 + u.k * (u.k * (74 - 47 * u.k) - 128))",
    )
    arc_length = _let(
        "u", series, k=f"arc.tilt * {(EQUATORIAL_RADIUS / POLAR_RADIUS) ** 2 - 1!r}D"
    )
    # Correct for the longitude residual along the parallel, leaving only a second-order error.
    corrected_length = _geodesic_sql(
        "t.aim",
        f"{arc_length} - {EQUATORIAL_RADIUS!r}D * g.east * {longitude_residual}",
    )

    next_state = _let(
        "n",
        "IF(abs(o.miss) < 1e-8, struct(t.aim AS aim, t.aim AS low, t.aim AS high),"
        " struct(IF(step <= 6 AND n.aim > n.low AND n.aim < n.high, n.aim, (n.low + n.high) / 2)"
        " AS aim, n.low AS low, n.high AS high))",
        aim="t.aim - try_divide(o.miss * g.north2, sin(arc.sigma))",
        low="IF(o.miss < 0, t.aim, t.low)",
        high="IF(o.miss < 0, t.high, t.aim)",
    )
    solver_step = _geodesic_sql("t.aim", _let("o", next_state, miss=longitude_residual))
    spherical_azimuth = (
        "atan2(e.cos2 * sin(e.span), e.cos1 * e.sin2 + e.sin1 * e.cos2 * cos(e.span))"
    )
    solver = _let(
        "e",
        f"aggregate(sequence(1, 46), struct({spherical_azimuth} AS aim, 0D AS low, pi() AS high),"
        f" (t, step) -> IF(t.low = t.high, t, {solver_step}), t -> {corrected_length})",
        sin1="greatest(abs(sin(r.a)), abs(sin(r.b)))",
        cos1="least(cos(r.a), cos(r.b))",
        sin2="IF(r.a * r.b > 0, -1, 1) * least(abs(sin(r.a)), abs(sin(r.b)))",
        cos2="greatest(cos(r.a), cos(r.b))",
        span="radians(180 - abs(180 - abs(pair.a.x - pair.b.x)))",
    )
    reduced_latitudes = {
        endpoint: f"atan((1 - {f}) * tan(radians(pair.{endpoint}.y)))"
        for endpoint in "ab"
    }
    return f"pair -> {_let('r', solver, **reduced_latitudes)}"


def distance(a: Column, b: Column, at_most: float = math.inf) -> Column:
    """Return the geodesic distance between two points in metres, or null if either is null.

    Setting ``at_most`` to ``SHORT_LINE_METRES`` or less selects a cheaper expression, whose
    results above that limit are only approximate.
    """
    approx_distance = short_distance(a, b)
    if at_most <= SHORT_LINE_METRES:
        return approx_distance
    pair = F.array(F.struct(a.alias("a"), b.alias("b")))
    long_distance = F.call_function("transform", pair, F.expr(_long_distance_sql()))[0]
    return F.when(approx_distance > SHORT_LINE_METRES, long_distance).otherwise(
        approx_distance
    )


def within_distance(a: Column, b: Column, metres: float) -> Column:
    """Return whether two points are at most ``metres`` apart, or null if either is null."""
    return distance(a, b, at_most=metres) <= metres


@dataclass(frozen=True)
class Area:
    """A latitude/longitude bounding box with inclusive bounds.

    The box crosses the antimeridian if ``west`` is greater than ``east``.
    """

    south: float
    north: float
    west: float
    east: float

    def __post_init__(self) -> None:
        if not (
            abs(self.south) <= 90
            and abs(self.north) <= 90
            and abs(self.west) <= 180
            and abs(self.east) <= 180
        ):
            raise ValueError(f"{self} is not on earth.")

    @classmethod
    def around(cls, latitude: float, longitude: float, metres: float) -> "Area":
        """Return a bounding box enclosing the circle with the given centre and radius."""
        if not (
            abs(latitude) <= 90 and abs(longitude) <= 180 and not math.isnan(metres)
        ):
            raise ValueError(
                f"({latitude}, {longitude}) with radius {metres} is not a circle on earth."
            )
        padded_radius = max(metres, 0) + 0.01
        half_height = math.degrees(padded_radius / MIN_CURVATURE_RADIUS)
        south = max(latitude - half_height, -90.0)
        north = min(latitude + half_height, 90.0)
        max_abs_latitude = min(abs(latitude) + half_height, 90)
        half_width = math.degrees(
            padded_radius
            / (EQUATORIAL_RADIUS * math.cos(math.radians(max_abs_latitude)))
        )
        if half_width >= 180:
            return cls(south, north, -180.0, 180.0)
        west = longitude - half_width
        east = longitude + half_width
        return cls(
            south, north, west + 360 * (west <= -180), east - 360 * (east >= 180)
        )

    def touches(self, south: str, north: str, west: str, east: str) -> Column:
        """Return whether the area intersects the box in these columns, which must not cross the antimeridian."""

        def overlaps(min_col: str, max_col: str, start: float, end: float) -> Column:
            return (F.col(max_col) >= float(start)) & (F.col(min_col) <= float(end))

        if self.west <= self.east:
            longitude_overlaps = overlaps(west, east, self.west, self.east)
        else:
            longitude_overlaps = overlaps(west, east, self.west, 180) | overlaps(
                west, east, -180, self.east
            )
        return overlaps(south, north, self.south, self.north) & longitude_overlaps

    def holds(self) -> Column:
        """Return whether the area contains the row's ``latitude`` and ``longitude``.

        Compares columns directly with literals to allow predicate pushdown to Parquet and JDBC sources.
        """
        return self.touches("latitude", "latitude", "longitude", "longitude")


def bounding_box(latitude: float, longitude: float, metres: float) -> Column:
    """Build a bounding box filter on ``latitude`` and ``longitude`` that keeps every valid point in a circle."""
    return Area.around(latitude, longitude, metres).holds()


def approx_degrees_to_box(
    latitude: float, longitude: float, south: str, north: str, west: str, east: str
) -> Column:
    """Approximate the angular distance in degrees from a point to the box in these columns. Use only for ordering."""
    lat_gap = F.greatest(F.col(south) - latitude, latitude - F.col(north), F.lit(0.0))
    lon_gaps = (
        F.greatest(F.col(west) - lon, lon - F.col(east))
        for lon in (longitude - 360, longitude, longitude + 360)
    )
    return F.hypot(
        lat_gap,
        F.greatest(F.least(*lon_gaps), F.lit(0.0)) * math.cos(math.radians(latitude)),
    )
