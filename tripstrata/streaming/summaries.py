"""Streaming aggregations of bronze events by vehicle, window and shift, read by ``jobs.totals``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripstrata import schemas
from tripstrata.functions.numbers import finite_or_null, positive_or_null, total
from tripstrata.functions.times import HOUR, MINUTE, SECOND, event_date, period_start
from tripstrata.jobs.increments import merge_into_gold
from tripstrata.jobs.totals import POSITIONS, SHIFTS, WINDOW_KPIS, ZONE_DEMAND
from tripstrata.operators.totals import (
    add_up_demand,
    add_up_windows,
    join_shifts,
    newest_positions,
)
from tripstrata.sources.loads import append_idempotent
from tripstrata.sources.tables import Table, stream_layer
from tripstrata.sources.workspace import cached
from tripstrata.streaming.feeds import stream_valid_events, filter_new_rows
from tripstrata.streaming.runner import Trigger, start_foreach_batch

_QUARTER_HOUR = 15 * MINUTE
_LATENESS_THRESHOLD = 2 * HOUR
_QUARTER_HOURS_PER_DEMAND_WINDOW = 4


def stream_gold(
    spark: SparkSession,
    bronze: Table,
    gold: Table,
    checkpoint: str,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Incrementally update each vehicle's average speed, trip count and latest timestamp in gold."""
    return start_foreach_batch(
        stream_layer(spark, bronze, schemas.BRONZE),
        lambda batch_df, load_id: merge_into_gold(batch_df, gold, load_id),
        checkpoint,
        trigger,
    )


def stream_latest_positions(
    spark: SparkSession,
    bronze: Table,
    target: Table,
    checkpoint: str,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Maintain each vehicle's latest position; out-of-order events never overwrite a newer one.

    Events with an event time after their ingestion time indicate clock skew and are ignored.
    """

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        POSITIONS.add(newest_positions(batch_df), target, load_id)

    events_df = stream_valid_events(spark, bronze).filter(
        "event_time <= ingestion_time"
    )
    return start_foreach_batch(events_df, process_batch, checkpoint, trigger)


def stream_window_kpis(
    spark: SparkSession,
    bronze: Table,
    target: Table,
    sightings: Table,
    checkpoint: str,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Maintain KPIs per 15-minute tumbling window.

    Rows ingested more than two hours after their window ends are counted separately.
    ``sightings`` stores the vehicles seen in each window to keep the distinct count exact.
    """
    window_keys = ("window_start", "event_date")

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        on_time = F.col("on_time")
        speed = finite_or_null("speed")
        vehicle_metrics_df = batch_df.groupBy(*window_keys, "vehicle_id").agg(
            F.count_if(on_time).alias("record_count"),
            F.count_if(~on_time).alias("overdue_count"),
            total(F.when(on_time, speed)).alias("speed_sum"),
            F.count(F.when(on_time, speed)).alias("speed_count"),
        )
        with cached(vehicle_metrics_df):
            active_vehicles_df = vehicle_metrics_df.filter("record_count > 0").select(
                "vehicle_id", *window_keys
            )
            with cached(
                filter_new_rows(active_vehicles_df, sightings, load_id, "window_start")
            ) as new_vehicles_df:
                metrics_df = vehicle_metrics_df.drop("vehicle_id").withColumn(
                    "vehicle_count", F.lit(0)
                )
                vehicle_counts_df = new_vehicles_df.select(
                    *window_keys, F.lit(1).alias("vehicle_count")
                )
                increments_df = add_up_windows(
                    metrics_df.unionByName(vehicle_counts_df, allowMissingColumns=True)
                )
                WINDOW_KPIS.add(increments_df, target, load_id)
                append_idempotent(
                    new_vehicles_df,
                    sightings,
                    load_id,
                    ["event_date"],
                    ["window_start"],
                )

    window_start = period_start("event_time", _QUARTER_HOUR)
    ingestion_offset_micros = F.unix_micros("ingestion_time") - F.unix_micros(
        window_start
    )
    events_df = stream_valid_events(spark, bronze).select(
        "vehicle_id",
        "speed",
        window_start.alias("window_start"),
        event_date().alias("event_date"),
        (ingestion_offset_micros <= _QUARTER_HOUR + _LATENESS_THRESHOLD).alias(
            "on_time"
        ),
    )
    return start_foreach_batch(events_df, process_batch, checkpoint, trigger)


def stream_zone_demand(
    spark: SparkSession,
    bronze: Table,
    target: Table,
    checkpoint: str,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Maintain pickup counts and total fares per zone over one-hour windows sliding every 15 minutes."""

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        # Pre-aggregate by quarter hour so only partial sums are exploded into the four overlapping windows.
        quarter_hour_totals_df = batch_df.groupBy(
            "pickup_location_id",
            F.unix_micros(period_start("event_time", _QUARTER_HOUR)).alias("quarter"),
        ).agg(
            F.count("*").alias("trip_count"),
            total(positive_or_null("base_passenger_fare")).alias("total_fare"),
        )
        window_starts_sql = f"sequence(quarter - {(_QUARTER_HOURS_PER_DEMAND_WINDOW - 1) * _QUARTER_HOUR}, quarter, {_QUARTER_HOUR}L)"
        increments_df = (
            quarter_hour_totals_df.withColumn(
                "quarter", F.explode(F.expr(window_starts_sql))
            )
            .withColumn("window_start", F.timestamp_micros("quarter"))
            .withColumn("event_date", event_date("window_start"))
            .drop("quarter")
        )
        ZONE_DEMAND.add(add_up_demand(increments_df), target, load_id)

    events_df = stream_valid_events(spark, bronze).filter("pickup_location_id > 0")
    return start_foreach_batch(events_df, process_batch, checkpoint, trigger)


def stream_vehicle_shifts(
    spark: SparkSession,
    bronze: Table,
    target: Table,
    checkpoint: str,
    trigger: Trigger | None = None,
    gap_seconds: int = 7200,
) -> StreamingQuery:
    """Sessionize each vehicle's events into shifts, merging shifts when a late event bridges their gap.

    Events in the same ``gap_seconds`` tumbling window always share a shift and are pre-aggregated.
    At the default gap, even a hot key such as a fleet-wide ID contributes at most 12 rows per day
    per batch to the window function that merges shifts.
    """

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        partial_shifts_df = batch_df.groupBy(
            "vehicle_id", period_start("event_time", max(gap_seconds * SECOND, 1))
        ).agg(
            F.min("event_time").alias("shift_start"),
            F.max("event_time").alias("shift_end"),
            F.count("*").alias("trip_count"),
            total(finite_or_null("trip_miles")).alias("total_miles"),
            F.lit(gap_seconds).cast("long").alias("gap_seconds"),
        )
        SHIFTS.add(join_shifts(partial_shifts_df), target, load_id)

    return start_foreach_batch(
        stream_valid_events(spark, bronze), process_batch, checkpoint, trigger
    )
