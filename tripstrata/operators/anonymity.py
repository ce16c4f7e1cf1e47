"""Trip aggregates that identify no individual vehicle: k-anonymity by local generalization (Sweeney, 2002).

Trips are first grouped at the finest grain. Groups with enough vehicles are released, and only the rest
are rolled up to a coarser grain. Each of those has fewer than k ids, so it is carried forward as partial
sums and a short list of ids, and the trips themselves are scanned once.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.numbers import positive_or_null
from tripstrata.functions.times import DAY, HOUR, period_start
from tripstrata.operators.ordering import top_n_per_group
from tripstrata.operators.trips import filter_routed_trips
from tripstrata.sources.workspace import cached, checkpoint_df

MIN_VEHICLES = 5
WITHHELD = "withheld"

_ZONE_COLUMNS = ("pulocationid", "dolocationid")
_GROUP_KEYS = ("period_start", *_ZONE_COLUMNS)
_SUM_COLUMNS = ("trip_count", "fare_sum", "fare_count")


@dataclass(frozen=True)
class Grain:
    """An aggregation level that groups by periods of ``length`` microseconds and the columns in ``zones``."""

    name: str
    length: int
    zones: tuple[str, ...]


# Ordered from finest to coarsest; each grain is a rollup of the previous one.
GRAINS = (
    Grain("route_hour", HOUR, _ZONE_COLUMNS),
    Grain("route_day", DAY, _ZONE_COLUMNS),
    Grain("zone_day", DAY, _ZONE_COLUMNS[:1]),
    Grain("day", DAY, ()),
)


def _aggregate_at_grain(df: DataFrame, grain: Grain, min_vehicles: int) -> DataFrame:
    """Compute sums and ``vehicle_count`` per group, listing all ``vehicles`` for groups below the threshold."""
    null_zones = {
        zone: F.lit(None).cast("int")
        for zone in _ZONE_COLUMNS
        if zone not in grain.zones
    }
    generalized = df.withColumns(
        {"period_start": period_start("period_start", grain.length), **null_zones}
    )
    sums = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
    with cached(generalized.groupBy(*_GROUP_KEYS, "vehicle").agg(*sums)) as per_vehicle:
        # Cap the number of ids each task emits per group, regardless of group size.
        top_ids = top_n_per_group(
            per_vehicle, _GROUP_KEYS, ["vehicle"], min_vehicles
        ).select(*_GROUP_KEYS, "vehicle")
        grouped = (
            per_vehicle.drop("vehicle")
            .unionByName(top_ids, allowMissingColumns=True)
            .groupBy(*_GROUP_KEYS)
        )
        vehicle_count = F.count("trip_count")
        vehicle_ids = F.when(vehicle_count < min_vehicles, F.collect_list("vehicle"))
        return checkpoint_df(
            grouped.agg(
                *sums,
                vehicle_count.alias("vehicle_count"),
                vehicle_ids.alias("vehicles"),
            )
        )


def generalize_trips(trips: DataFrame, min_vehicles: int = MIN_VEHICLES) -> DataFrame:
    """Aggregate each trip exactly once, at the finest ``grain`` with ``min_vehicles`` distinct ids remaining.

    Days whose remaining trips have too few vehicles get the grain ``WITHHELD`` and must not be shared.
    Trips need a vehicle id, a pickup time and both zones. ``mean_fare`` averages finite, positive fares.
    """
    if min_vehicles < 1:
        raise ValueError("A released group has at least one vehicle.")
    fare = positive_or_null("base_passenger_fare")
    valid_trips = filter_routed_trips(trips).filter(
        F.col("hvfhs_license_num").isNotNull()
    )
    pending = valid_trips.select(
        F.col("pickup_datetime").alias("period_start"),
        *_ZONE_COLUMNS,
        F.col("hvfhs_license_num").alias("vehicle"),
        F.lit(1).alias("trip_count"),
        fare.alias("fare_sum"),
        fare.isNotNull().cast("int").alias("fare_count"),
    )
    released_dfs = []
    for grain in GRAINS:
        groups = _aggregate_at_grain(pending, grain, min_vehicles)
        released_dfs.append(
            groups.filter("vehicles IS NULL").withColumn("grain", F.lit(grain.name))
        )
        small_groups = groups.filter("vehicles IS NOT NULL")
        pending = small_groups.selectExpr(
            *_GROUP_KEYS, *_SUM_COLUMNS, "posexplode(vehicles) AS (place, vehicle)"
        )
        pending = pending.withColumns(
            {name: F.expr(f"IF(place = 0, {name}, 0)") for name in _SUM_COLUMNS}
        )
    all_groups = reduce(
        lambda acc, df: acc.union(df),
        released_dfs,
        small_groups.withColumn("grain", F.lit(WITHHELD)),
    )
    mean_fare = F.try_divide("fare_sum", "fare_count").alias("mean_fare")
    return all_groups.select(
        "grain", *_GROUP_KEYS, "trip_count", "vehicle_count", mean_fare
    )
