"""Partial aggregates that can be computed per batch and merged later, in any order and grouping."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.times import SECOND

GOLD_SUM_COLUMNS = ("trip_count", "speed_sum", "speed_count")


def add_up(rows: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum all remaining columns."""
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in keys)
    )


def _with_avg_speed(sums: DataFrame) -> DataFrame:
    return sums.withColumn("avg_speed", F.try_divide("speed_sum", "speed_count"))


def vehicle_sums(silver: DataFrame, *extra_keys: Column) -> DataFrame:
    """Aggregate events into gold rows, with the latest time and the sums needed to update the average."""
    sums = silver.groupBy("vehicle_id", *extra_keys).agg(
        F.count("*").alias("trip_count"),
        F.sum("speed").alias("speed_sum"),
        F.count("speed").alias("speed_count"),
        F.max("event_time").alias("last_event_time"),
    )
    return _with_avg_speed(sums)


def add_up_vehicles(parts: DataFrame, *further: Column) -> DataFrame:
    """Merge ``vehicle_sums`` rows into one row per vehicle, adding any aggregates given in ``further``."""
    sums = (F.sum(name).alias(name) for name in GOLD_SUM_COLUMNS)
    last_event_time = F.max("last_event_time").alias("last_event_time")
    return _with_avg_speed(
        parts.groupBy("vehicle_id").agg(*sums, last_event_time, *further)
    )


def newest_positions(rows: DataFrame) -> DataFrame:
    """Return the latest event per vehicle, breaking ties by latest ingestion time, then by greatest values."""
    sort_key = F.struct(
        "event_time", "ingestion_time", "latitude", "longitude", "speed"
    )
    return (
        rows.groupBy("vehicle_id")
        .agg(F.max(sort_key).alias("newest"))
        .select("vehicle_id", "newest.*")
    )


def add_up_windows(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates per time window. Each vehicle must be counted only where it first appears."""
    sums = add_up(parts.drop("mean_speed"), "window_start", "event_date")
    return sums.withColumn("mean_speed", F.try_divide("speed_sum", "speed_count"))


def add_up_demand(parts: DataFrame) -> DataFrame:
    return add_up(parts, "pickup_location_id", "window_start", "event_date")


def join_shifts(pieces: DataFrame) -> DataFrame:
    """Merge each vehicle's shift intervals that overlap or are at most ``gap_seconds`` apart."""
    by_start = Window.partitionBy("vehicle_id").orderBy("shift_start", "shift_end")
    prev_max_end = F.max("shift_end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("shift_start") - F.unix_micros(prev_max_end)
    running_window = by_start.rowsBetween(Window.unboundedPreceding, 0)
    return (
        pieces.withColumn("is_new", gap_micros > F.col("gap_seconds") * SECOND)
        .withColumn("shift", F.count_if("is_new").over(running_window))
        .groupBy("vehicle_id", "shift")
        .agg(
            F.min("shift_start").alias("shift_start"),
            F.max("shift_end").alias("shift_end"),
            F.sum("trip_count").alias("trip_count"),
            F.sum("total_miles").alias("total_miles"),
            F.max("gap_seconds").alias("gap_seconds"),
        )
    )
