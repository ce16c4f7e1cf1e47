"""Week-ahead forecast of hourly pickups per zone.

Hourly counts in low-volume zones are mostly noise, so the forecast starts from the regional weekly
profile scaled to the zone's volume. It then adjusts for the zone's own seasonality, first by hour of
day and then by hour of week, with less shrinkage the more trips the zone has.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.times import HOUR, period_number
from tripstrata.sources.workspace import checkpoint_df

HOURS_PER_WEEK = 168
_ZONE_COLUMN = "pickup_location_id"

# Prior strength: a zone's own seasonality gets 50% weight at this many expected trips.
_PRIOR_TRIPS = 30.0


def _build_weekly_grid(
    silver: DataFrame, week_start: datetime, lookback_weeks: int
) -> DataFrame:
    """Return 168 hourly rows per zone with history, holding historical counts (``past``) and ``actual_trips``.

    A one-off spike, such as a concert or a batch of replayed events, is not expected to recur. A count
    is treated as a spike, and replaced by the median for its hour of week, if it exceeds twice that
    median by more than both the Poisson noise margin and the region's average hourly volume.
    """
    event_time = F.col("event_time")
    trips = silver.filter(
        (F.col(_ZONE_COLUMN) > 0)
        & (event_time >= week_start - timedelta(weeks=lookback_weeks))
        & (event_time < week_start + timedelta(weeks=1))
    )
    hour_offset = period_number(
        F.unix_micros(event_time) - F.unix_micros(F.lit(week_start)), HOUR
    )
    weekly_count_exprs = (
        f"count_if(week = {-weeks_ago})" for weeks_ago in range(1, lookback_weeks + 1)
    )
    hourly_counts = (
        trips.withColumns(
            {
                "hour": F.pmod(hour_offset, HOURS_PER_WEEK).cast("int"),
                "week": F.floor(hour_offset / HOURS_PER_WEEK),
            }
        )
        .groupBy(_ZONE_COLUMN, "hour")
        .agg(
            F.expr(f"array({', '.join(weekly_count_exprs)}) AS counts"),
            F.expr("count_if(week < 0) AS past"),
            F.expr("count_if(week = 0) AS actual"),
            F.expr("bool_or(week < 0) AS is_known"),
        )
    )
    hourly_counts = checkpoint_df(hourly_counts).withColumn(
        "median", F.sort_array("counts")[lookback_weeks // 2]
    )
    regional_hourly_mean = (hourly_counts.agg(F.sum("past")).first()[0] or 0) / (
        lookback_weeks * HOURS_PER_WEEK
    )
    is_spike = (
        f"n > 2 * median + greatest(5 * sqrt(median + 1), {regional_hourly_mean!r}D)"
    )
    return (
        hourly_counts.withColumn(
            "past",
            F.expr(
                f"aggregate(counts, 0L, (total, n) -> total + IF({is_spike}, median, n))"
            ),
        )
        # Collect each zone's week into one row to fill in missing hours without a join.
        .groupBy(_ZONE_COLUMN)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(hour, struct(past, actual)))) AS hours"
            ),
            F.sum("past").alias("zone_trips"),
            F.max("is_known").alias("is_known"),
        )
        .filter("is_known")
        .withColumn("hour", F.explode(F.expr(f"sequence(0, {HOURS_PER_WEEK - 1})")))
        .selectExpr(
            _ZONE_COLUMN,
            "hour",
            "zone_trips",
            "coalesce(try_element_at(hours, hour).past, 0) AS past",
            "coalesce(try_element_at(hours, hour).actual, 0) AS actual_trips",
        )
    )


def forecast_zone_demand(
    silver: DataFrame, week_start: datetime, lookback_weeks: int = 3
) -> DataFrame:
    """Return forecast and actual trips for the week starting at ``week_start``.

    The forecast uses the preceding ``lookback_weeks``. Every zone with a trip in that period gets all 168 hours.
    """
    past = F.col("past")
    expected = F.col("expected")
    week_start_micros = F.unix_micros(F.lit(week_start))
    region_window = Window.partitionBy("hour")
    hour_of_day_window = Window.partitionBy(_ZONE_COLUMN, F.col("hour") % 24)
    zone_share = F.coalesce(
        F.try_divide("zone_trips", F.sum("zone_trips").over(region_window)), F.lit(0.0)
    )
    daily_factor = (F.sum(past).over(hour_of_day_window) + _PRIOR_TRIPS) / (
        F.sum(expected).over(hour_of_day_window) + _PRIOR_TRIPS
    )
    weekly_factor = (past + _PRIOR_TRIPS) / (expected + _PRIOR_TRIPS)
    return (
        _build_weekly_grid(silver, week_start, lookback_weeks)
        .withColumn("expected", zone_share * F.sum(past).over(region_window))
        .withColumn("expected", expected * daily_factor)
        .select(
            _ZONE_COLUMN,
            F.timestamp_micros(
                week_start_micros + F.col("hour").cast("long") * HOUR
            ).alias("hour_start"),
            "actual_trips",
            (expected * weekly_factor / lookback_weeks).alias("forecast_trips"),
        )
    )
