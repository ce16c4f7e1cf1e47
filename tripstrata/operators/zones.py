"""Trip flows between zones. Zone ids start at 1; lower values mean the zone is unknown."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.numbers import is_finite, is_positive, positive_or_null
from tripstrata.functions.times import HOUR, SECOND, period_start
from tripstrata.operators.activity import has_plausible_duration, trip_end_micros
from tripstrata.operators.graphs import page_rank, shortest_paths
from tripstrata.operators.joins import join_lookup
from tripstrata.operators.layers import drop_null_keys
from tripstrata.operators.quantiles import (
    exact_median,
    median_from_counts,
    build_value_counts,
    values_at_ranks,
)
from tripstrata.operators.slicing import Slicing
from tripstrata.operators.trips import normalize_trips
from tripstrata.sources.workspace import checkpoint_df

ROUTE_KEYS = ("pickup_location_id", "dropoff_location_id")


def filter_routed_trips(silver: DataFrame) -> DataFrame:
    return silver.filter("pickup_location_id > 0 AND dropoff_location_id > 0")


def route_counts(silver: DataFrame) -> DataFrame:
    return (
        filter_routed_trips(silver)
        .groupBy(*ROUTE_KEYS)
        .agg(F.count("*").alias("trip_count"))
    )


def zone_flow_matrix(silver: DataFrame) -> DataFrame:
    """Return each route's trip count, share and rank within its origin, median trip time and mean fare."""
    fare = positive_or_null("base_passenger_fare")
    fare_aggs = (F.sum(fare).alias("fare_total"), F.count(fare).alias("fare_count"))
    time_counts = build_value_counts(
        filter_routed_trips(silver),
        ROUTE_KEYS,
        positive_or_null("trip_time"),
        *fare_aggs,
    )
    routes = time_counts.groupBy(*ROUTE_KEYS).agg(
        F.sum("copies").alias("trip_count"),
        F.try_divide(F.sum("fare_total"), F.sum("fare_count")).alias("mean_fare"),
    )
    medians = median_from_counts(time_counts, ROUTE_KEYS, "median_trip_time")
    origin_window = Window.partitionBy("pickup_location_id")
    rank_window = origin_window.orderBy(F.desc("trip_count"), "dropoff_location_id")
    return routes.join(medians, list(ROUTE_KEYS), "left").select(
        *ROUTE_KEYS,
        "trip_count",
        (F.col("trip_count") / F.sum("trip_count").over(origin_window)).alias(
            "origin_share"
        ),
        F.row_number().over(rank_window).alias("origin_rank"),
        "median_trip_time",
        "mean_fare",
    )


def zone_hourly_balance(silver: DataFrame) -> DataFrame:
    """Count pickups and drop-offs per zone and UTC hour, with the zone's cumulative net inflow."""
    arrival = F.when(has_plausible_duration(), F.timestamp_micros(trip_end_micros()))
    trip_endpoints = silver.withColumn("arrival", arrival).selectExpr(
        "stack(2, pickup_location_id, event_time, true, dropoff_location_id, arrival, false)"
        " AS (location_id, at, is_pickup)"
    )
    hourly_counts = (
        trip_endpoints.filter("location_id > 0 AND at IS NOT NULL")
        .groupBy("location_id", period_start("at", HOUR).alias("hour_start"))
        .agg(
            F.expr("count_if(is_pickup) AS pickups"),
            F.expr("count_if(NOT is_pickup) AS dropoffs"),
        )
        .withColumn("net_inflow", F.expr("dropoffs - pickups"))
    )
    running_window = Window.partitionBy("location_id").orderBy("hour_start")
    return hourly_counts.withColumn(
        "running_inflow", F.sum("net_inflow").over(running_window)
    )


def zone_waiting_times(
    trips: DataFrame, max_wait_seconds: float = 7200.0, max_overlap_ratio: float = 0.05
) -> DataFrame:
    """Return the median wait for the next pickup, and the share of same-zone pickups, per drop-off zone.

    A trip without a plausible duration ends the previous wait but does not start one. A gap longer than
    ``max_wait_seconds`` ends the shift. An id is excluded as shared by several vehicles if more than
    ``max_overlap_ratio`` of its trips overlap its next pickup; duplicate records do not count as overlaps.
    """
    events = drop_null_keys(normalize_trips(trips, keep=["row_no"]))
    slicing = Slicing.plan(
        events, ["vehicle_id"], ["event_time", "row_no"], trips.count()
    )
    wait_seconds = (F.unix_micros("next.event_time") - trip_end_micros()) / SECOND
    trip_gaps = checkpoint_df(
        slicing.with_next(events, ["event_time", "pickup_location_id"])
        .filter(has_plausible_duration() & F.expr("next.event_time > event_time"))
        .select(
            "vehicle_id",
            F.col("dropoff_location_id").alias("location_id"),
            wait_seconds.alias("wait"),
            F.expr("next.pickup_location_id <=> dropoff_location_id AS stayed"),
        )
    )
    overlap_ratios = trip_gaps.groupBy("vehicle_id").agg(
        F.expr("avg(int(wait < 0)) AS share")
    )
    shared_ids = checkpoint_df(
        overlap_ratios.filter(F.col("share") > max_overlap_ratio).select("vehicle_id")
    )
    waits = join_lookup(
        trip_gaps, shared_ids, ["vehicle_id"], "anti", shared_ids.count()
    ).filter((F.col("location_id") > 0) & F.col("wait").between(0, max_wait_seconds))
    totals = waits.groupBy("location_id").agg(
        F.count("*").alias("wait_count"),
        F.avg(F.col("stayed").cast("double")).alias("stayed_share"),
    )
    return totals.join(
        exact_median(waits, ["location_id"], F.col("wait"), "median_wait_seconds"),
        "location_id",
    )


def zone_travel_times(silver: DataFrame) -> DataFrame:
    """Compute all-pairs shortest travel times over the observed routes, weighted by median trip time."""
    trips = filter_routed_trips(silver).filter(
        is_positive("trip_time") & (F.col(ROUTE_KEYS[0]) != F.col(ROUTE_KEYS[1]))
    )
    edges = checkpoint_df(
        exact_median(trips, ROUTE_KEYS, F.col("trip_time"), "weight").toDF(
            "source", "target", "weight"
        )
    )
    return (
        shortest_paths(edges)
        .join(edges, ["source", "target"], "left")
        .selectExpr(
            "int(source) AS from_location_id",
            "int(target) AS to_location_id",
            "length AS best_seconds",
            "weight AS direct_seconds",
        )
    )


def zone_flow_rank(silver: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return each zone's PageRank (long-run share of vehicles) over the trip flows, departures and arrivals."""
    flows = checkpoint_df(route_counts(silver).toDF("source", "target", "weight"))
    traffic = (
        flows.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, out, into)"
        )
        .groupBy("node")
        .agg(F.sum("out").alias("departures"), F.sum("into").alias("arrivals"))
    )
    return traffic.join(page_rank(flows, damping), "node").selectExpr(
        "node AS location_id", "share AS long_run_share", "departures", "arrivals"
    )


def fare_outliers(trips: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Find trips whose fare per mile is more than ``iqr_multiplier`` IQRs outside their pickup zone's quartiles."""
    zone_col = "pulocationid"
    rates = trips.filter(
        (F.col(zone_col) > 0)
        & is_positive("trip_miles")
        & is_finite("base_passenger_fare")
    ).selectExpr(
        "row_no",
        zone_col,
        "try_divide(base_passenger_fare, trip_miles) AS fare_per_mile",
    )
    rate = F.col("fare_per_mile")
    q1 = F.col("q1")
    q3 = F.col("q3")
    quartiles = checkpoint_df(
        values_at_ranks(
            rates, [zone_col], rate, {"q1": "(n + 3) div 4", "q3": "(3 * n + 3) div 4"}
        )
    )
    margin = iqr_multiplier * (q3 - q1)
    side = F.when(rate < q1 - margin, "low").when(rate > q3 + margin, "high")
    return (
        join_lookup(rates, quartiles, [zone_col], "inner", quartiles.count())
        .select("row_no", zone_col, rate, q1, q3, side.alias("side"))
        .filter(F.col("side").isNotNull())
    )
