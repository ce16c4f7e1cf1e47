"""Trip activity over time. A trip spans [pickup, pickup + duration), with the duration floored to seconds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.times import DAY, MINUTE, SECOND, period_number
from tripstrata.operators.slicing import Slicing
from tripstrata.sources.workspace import checkpoint_df


def has_plausible_duration() -> Column:
    """Check that the duration is between one second and one day; other values are placeholders or errors."""
    return F.col("trip_time").between(1, DAY // SECOND)


def trip_end_micros() -> Column:
    return F.unix_micros("event_time") + F.floor("trip_time") * SECOND


def _trip_intervals(silver: DataFrame) -> DataFrame:
    return silver.filter(has_plausible_duration()).select(
        "vehicle_id",
        F.unix_micros("event_time").alias("start"),
        trip_end_micros().alias("end"),
    )


def active_trips(silver: DataFrame, interval_minutes: int = 5) -> DataFrame:
    """Count active trips and distinct vehicles at each interval boundary, omitting boundaries with no trips."""
    step = interval_minutes * MINUTE
    first_tick = period_number(F.col("start") - 1, step) + 1
    last_tick = period_number(F.col("end") - 1, step)
    ticks = F.explode(
        F.when(first_tick <= last_tick, F.sequence(first_tick, last_tick))
    )
    return (
        _trip_intervals(silver)
        .select("vehicle_id", ticks.alias("mark"))
        .groupBy(F.timestamp_micros(F.col("mark") * step).alias("mark_time"))
        .agg(
            F.count("*").alias("trip_count"),
            F.count_distinct("vehicle_id").alias("vehicle_count"),
        )
    )


def vehicle_busy_time(silver: DataFrame) -> DataFrame:
    """Compute busy seconds and peak concurrent trips per vehicle and UTC date.

    Uses a sweep line: trips are split at midnight into +1 and -1 events, whose running sum is the active
    trip count. Busy time is the sum of the times it drops to zero minus the times it rises from zero.
    """
    keys = ["vehicle_id", "day"]
    days = F.sequence(
        period_number(F.col("start"), DAY), period_number(F.col("end") - 1, DAY)
    )
    deltas = (
        _trip_intervals(silver)
        .withColumn("day", F.explode(days))
        .selectExpr(
            *keys,
            f"inline(array(struct(greatest(start - day * {DAY}, 0) AS instant, 1 AS step),"
            f" struct(least(end - day * {DAY}, {DAY}) AS instant, -1 AS step)))",
        )
    )
    net_deltas = checkpoint_df(
        deltas.groupBy(*keys, "instant").agg(F.sum("step").alias("step"))
    )
    concurrency = Slicing.plan(net_deltas, keys, ["instant"]).with_totals(
        net_deltas, up_to={"running": F.col("step")}
    )
    busy_micros = F.expr(
        "sum(IF(running = 0, instant, 0) - IF(running = step, instant, 0))"
    )
    return (
        concurrency.groupBy(*keys)
        .agg(
            (busy_micros / SECOND).alias("busy_seconds"),
            F.max("running").alias("peak_trips"),
        )
        .selectExpr(
            "vehicle_id",
            "date_from_unix_date(int(day)) AS busy_date",
            "busy_seconds",
            "peak_trips",
        )
    )
