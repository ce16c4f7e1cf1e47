"""Streaming jobs from bronze into append-only tables."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripstrata import schemas
from tripstrata.functions.numbers import is_finite
from tripstrata.functions.times import HOUR, event_date, is_in_periods, period_number
from tripstrata.operators.joins import join_null_safe
from tripstrata.operators.layers import filter_valid_events
from tripstrata.operators.radius import SiteIndex
from tripstrata.operators.serving import (
    next_point_id,
    serving_projection,
    to_serving_rows,
)
from tripstrata.settings import MAX_BROADCAST_ROWS
from tripstrata.sources.files import Location
from tripstrata.sources.loads import (
    LOAD_ID,
    append_idempotent,
    with_load_id,
    exclude_load,
)
from tripstrata.sources.tables import (
    Table,
    append_stream,
    has_data,
    read_layer,
    read_or_empty,
    read_partitions,
    require_partitioning,
    require_disjoint_paths,
    stream_layer,
)
from tripstrata.sources.workspace import cached
from tripstrata.streaming.runner import Trigger, start_foreach_batch


def stream_valid_events(spark: SparkSession, bronze: Table) -> DataFrame:
    return filter_valid_events(stream_layer(spark, bronze, schemas.BRONZE))


def _get_stored_dates(spark: SparkSession, table: Table, dates: set[str]) -> set[str]:
    """Return the subset of ``dates`` that may have rows in a table partitioned by ``event_date``."""
    root = Location(spark, table.path)
    return {
        day
        for day in dates
        if table.is_transactional or (root / f"event_date={day}").exists()
    }


def filter_new_rows(
    rows: DataFrame, table: Table, load_id: str, time_col: str = "event_time"
) -> DataFrame:
    """Deduplicate already distinct rows against earlier loads of a table partitioned by ``event_date``.

    A duplicate has the same ``time_col`` value as its original, so rows for dates not in the table skip the
    join. For the rest, only the matching date partitions are listed and only the matching hours are read. If
    there are few enough candidates, their hashes are broadcast to prefilter existing rows before the shuffle.
    """
    spark = rows.sparkSession
    if not has_data(spark, table):
        return rows
    hour = period_number(F.unix_micros(time_col), HOUR)
    hourly_counts = (
        rows.groupBy(F.col("event_date").cast("string"), hour).count().collect()
    )
    dates = _get_stored_dates(spark, table, {row[0] for row in hourly_counts})
    overlap = [row for row in hourly_counts if row[0] in dates]
    if not overlap:
        return rows
    on_stored_date = F.col("event_date").isin(
        [F.lit(day).cast("date") for day in sorted(dates)]
    )
    candidates = rows.filter(on_stored_date)
    stored = read_partitions(
        spark, table, with_load_id(rows.schema), "event_date", dates
    )
    existing_rows = exclude_load(stored, load_id).filter(
        is_in_periods((row[1] for row in overlap), HOUR, time_col)
    )
    if sum(row[2] for row in overlap) <= MAX_BROADCAST_ROWS.get(spark):
        row_hash = F.xxhash64(*rows.columns).alias("digest")
        candidate_hashes = F.broadcast(candidates.select(row_hash))
        existing_rows = (
            existing_rows.select("*", row_hash)
            .join(candidate_hashes, "digest", "semi")
            .drop("digest")
        )
    new_rows = join_null_safe(candidates, existing_rows, rows.columns, "anti")
    return (
        new_rows
        if overlap == hourly_counts
        else new_rows.union(rows.filter(~on_stored_date.eqNullSafe(True)))
    )


def stream_deduplicate(
    spark: SparkSession,
    bronze: Table,
    target: Table,
    checkpoint: str,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Append each distinct valid event once, no matter how late a duplicate arrives."""

    def write_batch(batch: DataFrame, load_id: str) -> None:
        events = (
            batch.select(*schemas.EVENT_COLUMNS)
            .distinct()
            .withColumn("event_date", event_date())
        )
        # Cache only when deduplicating against stored events, which takes multiple passes over the batch.
        with cached(events) if has_data(spark, target) else nullcontext():
            append_idempotent(
                filter_new_rows(events, target, load_id),
                target,
                load_id,
                ["event_date"],
                ["event_time"],
            )

    return start_foreach_batch(
        stream_valid_events(spark, bronze), write_batch, checkpoint, trigger
    )


def compact_loads(spark: SparkSession, source: Table, target: Table) -> None:
    """Copy deduplicated events or sightings into one partition per date instead of one per date and batch.

    Stop the stream first, then resume it from its checkpoint with the compacted copy as its target.
    """
    require_disjoint_paths(spark, source.path, target.path)
    require_partitioning(spark, source, ["event_date", LOAD_ID])
    rows = read_layer(spark, source).drop(LOAD_ID)
    timestamp_cols = [name for name, dtype in rows.dtypes if dtype == "timestamp"]
    append_idempotent(rows, target, "compacted", ["event_date"], timestamp_cols)


def stream_serve_points(
    spark: SparkSession,
    bronze: Table,
    target: Table,
    checkpoint: str,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Append every valid row to a serving table; a retried batch overwrites its previous attempt."""
    require_partitioning(spark, target, [LOAD_ID])
    next_id = None

    def write_batch(batch: DataFrame, load_id: str) -> None:
        # Read the next id from the table once per query start, then track it in memory.
        nonlocal next_id
        if next_id is None:
            existing_rows = read_or_empty(spark, target, with_load_id(schemas.SERVING))
            next_id = next_point_id(exclude_load(existing_rows, load_id))
        observation = Observation()
        rows = to_serving_rows(batch, next_id).observe(
            observation, F.max("id").alias("last")
        )
        append_idempotent(rows, target, load_id)
        next_id = max(next_id, (observation.get["last"] or 0) + 1)

    return start_foreach_batch(
        stream_valid_events(spark, bronze), write_batch, checkpoint, trigger
    )


def stream_site_alerts(
    spark: SparkSession,
    bronze: Table,
    sites: Table,
    target: Table,
    checkpoint: str,
    trigger: Trigger | None = None,
    speed_limit: float = 50.0,
) -> StreamingQuery:
    """For each event above the speed limit, append one alert per saved site whose radius contains it."""
    events = serving_projection(stream_valid_events(spark, bronze))
    speeding = events.filter(is_finite("speed") & (F.col("speed") > speed_limit))
    alerts = SiteIndex(read_layer(spark, sites, schemas.SITE)).join(speeding)
    return append_stream(
        alerts.select("site_id", *schemas.POINT_COLUMNS), target, checkpoint, trigger
    )
