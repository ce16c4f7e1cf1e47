"""Approximate aggregates from sketches that can be merged across tasks and days."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.times import event_date
from tripstrata.operators.dashboard import record_count
from tripstrata.operators.tracks import speed_readings
from tripstrata.operators.zones import ROUTE_KEYS, route_counts

# A theta sketch with 2^14 entries is exact up to that cardinality and has a 0.8% standard error
# above it. Unlike HyperLogLog, its estimate does not depend on merge order.
_SKETCH_BITS = 14

SPEED_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_vehicle_sketches(silver: DataFrame) -> DataFrame:
    """Return the row count and a theta sketch of vehicle ids for each UTC date."""
    # Sketches ignore empty strings, so add a prefix to count the empty id as a vehicle.
    prefixed_id = F.concat(F.lit("="), "vehicle_id")
    return silver.groupBy(event_date().alias("event_date")).agg(
        record_count(),
        F.theta_sketch_agg(prefixed_id, F.lit(_SKETCH_BITS)).alias("vehicles"),
    )


def trailing_vehicle_counts(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct vehicles for each date and for the trailing window of ``days`` ending on it."""
    exploded = sketches.withColumn(
        "delay", F.explode(F.expr(f"sequence(0, {days - 1})"))
    )
    is_same_day = F.col("delay") == 0
    merged_sketch = F.theta_union_agg("vehicles", F.lit(_SKETCH_BITS))
    return (
        exploded.groupBy(F.date_add("event_date", "delay").alias("event_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("record_count"))).alias("record_count"),
            F.max(F.when(is_same_day, F.theta_sketch_estimate("vehicles"))).alias(
                "day_vehicles"
            ),
            F.theta_sketch_estimate(merged_sketch).alias("week_vehicles"),
        )
        .filter(F.col("record_count").isNotNull())
    )


def approx_speed_quantiles(
    points: DataFrame,
    quantiles: Mapping[str, float] = SPEED_QUANTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate speed quantiles per vehicle. Each is an observed speed with rank error at most 1 / ``accuracy``."""
    estimates = F.percentile_approx("speed", list(quantiles.values()), accuracy).alias(
        "estimates"
    )
    return (
        speed_readings(points)
        .groupBy("vehicle_id")
        .agg(record_count(), estimates)
        .select(
            "vehicle_id",
            "record_count",
            *(
                F.col("estimates")[index].alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )


def frequent_routes(silver: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return the routes that account for at least 1 / ``one_in`` of all trips.

    Zones have low cardinality, so the partial counts per route are already small. No sketch is
    needed, and the estimates are exact.
    """
    counts = route_counts(silver)
    total_trips = counts.agg(F.sum("trip_count")).scalar()
    return counts.select(
        *ROUTE_KEYS,
        F.col("trip_count").alias("estimated_trips"),
        total_trips.alias("total_trips"),
    ).filter(f"estimated_trips * {one_in} >= total_trips")
