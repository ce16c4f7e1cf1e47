"""Track analytics over each vehicle's GPS points, ordered by event time and then by id."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions import geodesy
from tripstrata.functions.numbers import is_finite, total
from tripstrata.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    event_date,
    period_number,
    seconds_between,
)
from tripstrata.operators.columns import with_computed_once
from tripstrata.operators.dashboard import has_coordinates
from tripstrata.operators.layers import drop_null_keys, filter_valid_events
from tripstrata.operators.radius import SiteIndex
from tripstrata.operators.slicing import Slicing

_TRACK_ORDER = ("event_time", "id")
_GPS_FIX_COLUMNS = ("id", "event_time", "latitude", "longitude")


def speed_readings(points: DataFrame) -> DataFrame:
    """Return the points that have coordinates, a vehicle id, an event time and a finite speed."""
    valid_points = drop_null_keys(has_coordinates(points)).filter(is_finite("speed"))
    return valid_points.select("id", "vehicle_id", "event_time", "speed")


def _select_gps_fixes(points: DataFrame) -> DataFrame:
    return filter_valid_events(points).select("vehicle_id", *_GPS_FIX_COLUMNS)


def _leg_length(at_most: float = math.inf) -> Column:
    next_position = geodesy.position("next.longitude", "next.latitude")
    return geodesy.distance(geodesy.position(), next_position, at_most)


def position_jumps(
    points: DataFrame,
    tolerance_metres: float = 1000.0,
    max_metres_per_second: float = 55.0,
) -> DataFrame:
    """Find positions too far from the vehicle's previous one to be reachable in the elapsed time.

    These indicate GPS faults or ids shared by several vehicles.
    """
    fixes = _select_gps_fixes(points)
    legs = Slicing.plan(fixes, ["vehicle_id"], _TRACK_ORDER, points.count()).with_next(
        fixes, _GPS_FIX_COLUMNS
    )
    legs = legs.withColumn(
        "elapsed_seconds", seconds_between("event_time", "next.event_time")
    )
    max_distance = tolerance_metres + max_metres_per_second * F.col("elapsed_seconds")
    # Prefilter on the distance along a meridian and a parallel, an upper bound that needs no trigonometry.
    manhattan_radians = F.expr(
        "radians(abs(next.latitude - latitude) + abs(next.longitude - longitude))"
    )
    candidates = legs.filter(
        manhattan_radians * geodesy.MAX_CURVATURE_RADIUS > max_distance
    )
    with_distance = with_computed_once(candidates, "distance_m", _leg_length())
    return with_distance.filter(F.col("distance_m") > max_distance).selectExpr(
        "next.id AS id",
        "id AS previous_id",
        "vehicle_id",
        "elapsed_seconds",
        "distance_m",
    )


def vehicle_daily_distance(
    points: DataFrame, max_leg_metres: float = 200_000.0
) -> DataFrame:
    """Sum the distance in metres between consecutive points, per vehicle and UTC date.

    Legs longer than ``max_leg_metres`` are GPS faults: they are counted but excluded from the distance.
    """
    daily_keys = ["vehicle_id", "event_date"]
    fixes = _select_gps_fixes(points).withColumn("event_date", event_date())
    legs = Slicing.plan(fixes, daily_keys, _TRACK_ORDER, points.count()).with_next(
        fixes, ["latitude", "longitude"]
    )
    length = F.col("length")
    return (
        legs.withColumn("length", _leg_length(at_most=max_leg_metres))
        .groupBy(*daily_keys)
        .agg(
            F.count("*").alias("point_count"),
            total(F.when(length <= max_leg_metres, length)).alias("distance_m"),
            F.count_if(length > max_leg_metres).alias("skipped_legs"),
        )
    )


def speeding_episodes(
    points: DataFrame, speed_limit: float = 50.0, max_gap_seconds: float = 3600.0
) -> DataFrame:
    """Find runs of consecutive readings above the speed limit that span at least two distinct timestamps."""
    readings = speed_readings(points)
    slicing = Slicing.plan(readings, ["vehicle_id"], _TRACK_ORDER, points.count())
    within_max_gap = seconds_between("event_time", "next.event_time") <= max_gap_seconds
    speeding = (
        slicing.with_next(readings, ["id", "event_time"])
        .filter(F.col("speed") > speed_limit)
        .withColumns(
            {
                "first_id": F.col("id"),
                "next_id": F.when(within_max_gap, F.col("next.id")),
                "started_at": F.col("event_time"),
                "ended_at": F.col("event_time"),
                "point_count": F.lit(1),
                "max_speed": F.col("speed"),
            }
        )
    )
    aggregations = {
        "started_at": F.min("started_at"),
        "ended_at": F.max("ended_at"),
        "point_count": F.sum("point_count"),
        "max_speed": F.max("max_speed"),
    }
    episodes = slicing.collapse_runs(speeding, aggregations).filter(
        "started_at < ended_at"
    )
    return episodes.select("first_id", "vehicle_id", *aggregations)


def site_visits(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Group a vehicle's consecutive points inside one site into visits, with entry and exit times."""
    fixes = _select_gps_fixes(points)
    slicing = Slicing.plan(fixes, ["vehicle_id"], _TRACK_ORDER, points.count())
    site_matches = SiteIndex(sites).join(slicing.with_next(fixes, ["id", "event_time"]))
    visit_points = site_matches.withColumns(
        {
            "first_id": F.col("id"),
            "next_id": F.col("next.id"),
            "entered_at": F.col("event_time"),
            "last_seen_at": F.col("event_time"),
            "left_at": F.col("next.event_time"),
            "point_count": F.lit(1),
        }
    )
    aggregations = {
        "entered_at": F.min("entered_at"),
        "last_seen_at": F.max("last_seen_at"),
        "left_at": F.max_by("left_at", "position"),
        "point_count": F.sum("point_count"),
    }
    visits = slicing.collapse_runs(visit_points, aggregations, per=["site_id"])
    return visits.select("site_id", "first_id", "vehicle_id", *aggregations)


def rolling_speed(points: DataFrame, window_seconds: int = HOUR // SECOND) -> DataFrame:
    """Return each reading with its vehicle's mean speed over a trailing window, both bounds inclusive.

    A sliding frame would recompute the sum for every row. With time bucketed into blocks of the
    window's length, a window is a prefix of its own block plus a suffix of the previous one. These are
    two running sums, so the cost is linear and no subtraction can cause catastrophic cancellation.
    """
    window_micros = window_seconds * SECOND
    event_micros = F.unix_micros("event_time")
    exploded = (
        speed_readings(points)
        .withColumn("delay", F.explode(F.expr("array(0, 1)")))
        .withColumns(
            {
                "block": period_number(event_micros, window_micros) + F.col("delay"),
                "offset": F.pmod(event_micros, F.lit(window_micros)),
            }
        )
    )
    running_sums = Slicing.plan(
        exploded, ["vehicle_id", "block"], ["offset"], 2 * points.count()
    ).with_totals(
        exploded,
        up_to={
            "own_count": F.expr("1 - delay"),
            "own_sum": F.expr("IF(delay = 0, speed, 0)"),
        },
        from_on={
            "prior_count": F.col("delay"),
            "prior_sum": F.expr("IF(delay = 1, speed, 0)"),
        },
        spread_ties_by="id",
    )
    return running_sums.filter("delay = 0").selectExpr(
        "id",
        "vehicle_id",
        "event_time",
        "speed",
        "own_count + prior_count AS window_count",
        "(own_sum + prior_sum) / (own_count + prior_count) AS rolling_speed",
    )


def resample_speed_series(points: DataFrame, slot_minutes: int = 15) -> DataFrame:
    """Return each vehicle's mean speed per time slot, from its first to its last slot of each UTC date.

    Empty slots are forward-filled. Each window partition holds only one vehicle's slots for one day.
    """
    slot_micros = slot_minutes * MINUTE
    if DAY % slot_micros:
        raise ValueError("Slots must divide a day.")
    slots = (
        speed_readings(points)
        .groupBy(
            "vehicle_id",
            period_number(F.unix_micros("event_time"), slot_micros).alias("slot"),
        )
        .agg(F.count("*").alias("record_count"), F.avg("speed").alias("mean_speed"))
    )
    daily_window = Window.partitionBy(
        "vehicle_id", period_number(F.col("slot"), DAY // slot_micros)
    )
    filled_until = F.coalesce(
        F.lead("slot").over(daily_window.orderBy("slot")) - 1, F.col("slot")
    )
    return (
        slots.withColumn("filled_until", filled_until)
        .withColumn("filled", F.explode(F.sequence("slot", "filled_until")))
        .selectExpr(
            "vehicle_id",
            f"timestamp_micros(filled * {slot_micros}) AS slot_start",
            "IF(filled = slot, record_count, 0) AS record_count",
            "mean_speed",
        )
    )
