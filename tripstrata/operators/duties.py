"""Minimum fleet size: the fewest continuous vehicle duties that cover all trips (after Vazifeh et al., 2018).

Every handover from one trip to the next saves a duty, so the minimum follows from a maximum matching
of drop-offs to pickups in each zone. All vehicles have the same wait limit, so FIFO matching is
optimal: each pickup takes the longest-waiting available vehicle, which would be the first to expire.

The queue does not need to be simulated. Number a zone's drop-offs and pickups by time. Before pickup j,
let ``gone`` drop-offs have expired, ``come`` have arrived, and p have been skipped or matched. The pickup
takes drop-off ``max(p, gone) + 1`` if it has arrived, and p becomes the lesser of that number and ``come``.
Each step therefore only clamps p - j, so even a heavily skewed zone can be processed in parallel.
Trip pairs are never enumerated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.times import DAY, SECOND
from tripstrata.operators.recurrences import rank_chains, with_clamped_walk
from tripstrata.operators.slicing import Slicing
from tripstrata.operators.trips import filter_routed_trips
from tripstrata.sources.workspace import checkpoint_df

MAX_WAIT_SECONDS = 1800

# Tie-break order for simultaneous events: a vehicle is available from arrival to departure, inclusive.
_ARRIVAL, _PICKUP, _DEPARTURE = range(3)


def _zone_timelines(trips: DataFrame, wait_seconds: int) -> DataFrame:
    """Return arrival and pickup events with running counts per zone.

    ``come`` counts arrivals, ``gone`` counts departures and ``place`` counts pickups.
    """
    valid_trips = filter_routed_trips(trips).filter(
        F.col("trip_time").between(1, DAY // SECOND)
    )
    start = "unix_micros(pickup_datetime)"
    end = f"{start} + trip_time * {SECOND}L"
    events = valid_trips.selectExpr(
        "row_no",
        f"stack(3, dolocationid, {end}, {_ARRIVAL}, pulocationid, {start}, {_PICKUP},"
        f" dolocationid, {end} + {wait_seconds * SECOND:d}L, {_DEPARTURE}) AS (zone, instant, kind)",
    )
    counters = {"come": _ARRIVAL, "place": _PICKUP, "gone": _DEPARTURE}
    running_counts = Slicing.plan(
        events, ["zone"], ["instant", "kind", "row_no"], 3 * trips.count()
    ).with_totals(
        events,
        up_to={
            name: (F.col("kind") == kind).cast("long")
            for name, kind in counters.items()
        },
    )
    return checkpoint_df(
        running_counts.filter(F.col("kind") != _DEPARTURE).drop("instant")
    )


def match_handovers(
    trips: DataFrame, wait_seconds: int = MAX_WAIT_SECONDS
) -> DataFrame:
    """Return each valid trip's ``row_no`` and its predecessor in a maximum matching (``before``, null if none)."""
    if wait_seconds < 0:
        raise ValueError("A vehicle cannot wait for less than no time.")
    timelines = _zone_timelines(trips, wait_seconds)
    pickups = timelines.filter(F.col("kind") == _PICKUP).drop("kind")
    steps = pickups.withColumns(
        {"low": F.expr("least(gone + 1, come) - place"), "high": F.expr("come - place")}
    )
    next_arrival_sql = "greatest(value + place - 1, gone) + 1"
    # Give unmatched pickups distinct negative join keys, since null keys would skew the shuffle.
    join_key_sql = f"IF({next_arrival_sql} <= come, {next_arrival_sql}, -place) AS turn"
    keyed_pickups = with_clamped_walk(steps, "zone").selectExpr(
        "row_no", "zone", join_key_sql
    )
    arrivals = timelines.filter(F.col("kind") == _ARRIVAL).selectExpr(
        "zone", "come AS turn", "row_no AS before"
    )
    return keyed_pickups.join(arrivals, ["zone", "turn"], "left").select(
        "row_no", "before"
    )


def assign_min_fleet_duties(
    trips: DataFrame, wait_seconds: int = MAX_WAIT_SECONDS
) -> DataFrame:
    """Return each trip's ``duty_id`` (the ``row_no`` of the duty's first trip), ``trip_no`` and the ``duty_count``.

    A trip may follow one that ended in its pickup zone up to ``wait_seconds`` earlier, even across dates.
    Trips need a pickup time, both zones and a duration of one second to one day. Vehicle ids are ignored.
    """
    chains = rank_chains(
        match_handovers(trips, wait_seconds).withColumnRenamed("row_no", "node")
    )
    duty_count = chains.filter("hops = 0").count()
    return chains.selectExpr(
        "node AS row_no",
        "head AS duty_id",
        "hops + 1 AS trip_no",
        f"{duty_count}L AS duty_count",
    )
