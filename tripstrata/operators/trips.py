"""Convert typed or raw string trip records to events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tripstrata.functions.numbers import nan_to_null, parse_double
from tripstrata.functions.times import from_utc_ntz, parse_event_time
from tripstrata.operators.ordering import number_rows
from tripstrata.schemas import EVENT
from tripstrata.settings import MAX_BROADCAST_ROWS

# The source trip column for each event field, and the defaults a producer writes for missing values.
TRIP_COLUMNS = {
    "vehicle_id": "hvfhs_license_num",
    "event_time": "pickup_datetime",
    "pickup_location_id": "pulocationid",
    "dropoff_location_id": "dolocationid",
    "trip_miles": "trip_miles",
    "trip_time": "trip_time",
    "base_passenger_fare": "base_passenger_fare",
    "latitude": "latitude",
    "longitude": "longitude",
    "speed": "speed",
}
TRIP_DEFAULTS = {
    "pickup_location_id": -1,
    "dropoff_location_id": -1,
    "trip_miles": 0.0,
    "trip_time": 0.0,
    "base_passenger_fare": 0.0,
}

# Public trip files have no telemetry. Their events get nulls, which the silver layer rejects.
_OPTIONAL_COLUMNS = ("latitude", "longitude", "speed")


def normalize_trips(
    trips: DataFrame, missing_id: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Map trip columns to the ten event fields, ignoring case, and pass through the columns in ``keep``.

    Numeric strings are parsed leniently: invalid values and NaN become null, and zone ids such as
    ``132.0`` are truncated to integers. The event time keeps its type, and strings are not trimmed.
    """
    source_fields = {field.name.lower(): field for field in trips.schema}

    def build_event_column(name: str) -> Column:
        source = source_fields.get(TRIP_COLUMNS[name])
        target_type = EVENT[name].dataType
        if source is None:
            if name not in _OPTIONAL_COLUMNS:
                raise ValueError(f"The trips have no column {TRIP_COLUMNS[name]}.")
            return F.lit(None).cast(target_type)
        value = trips[source.name]
        if name == "event_time":
            return value
        if name == "vehicle_id":
            return F.coalesce(value.cast(target_type), F.lit(missing_id))
        if isinstance(source.dataType, StringType):
            value = parse_double(value)
        return value.try_cast(target_type)

    return trips.select(
        *(build_event_column(name).alias(name) for name in EVENT.names), *keep
    )


def filter_routed_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with a pickup time and both zone ids. Naive timestamps, as in public files, are read as UTC."""
    if isinstance(trips.select("pickup_datetime").schema[0].dataType, TimestampNTZType):
        trips = trips.withColumn("pickup_datetime", from_utc_ntz("pickup_datetime"))
    return trips.filter(
        "pickup_datetime IS NOT NULL AND pulocationid > 0 AND dolocationid > 0"
    )


def parse_csv_cell(text: Column, field: StructField) -> Column:
    """Parse a CSV cell as the field's type, returning null for NaN, invalid numbers and non-ISO timestamps."""
    if isinstance(field.dataType, StringType):
        return text
    if isinstance(field.dataType, TimestampType):
        return parse_event_time(text)
    number = parse_double(text).try_cast(field.dataType)
    # Try a direct cast first, since very large integers lose precision as doubles.
    return (
        number
        if isinstance(field.dataType, DoubleType)
        else F.coalesce(text.try_cast(field.dataType), number)
    )


def fill_trip_defaults(events: DataFrame) -> DataFrame:
    """Fill null zone ids with -1, and null or NaN miles, durations and fares with 0.0."""
    return events.fillna(TRIP_DEFAULTS)


def _head_by_row_number(trips: DataFrame, limit: int) -> DataFrame:
    """Filter to a leading ``row_no`` range with at least ``limit`` trips, falling back to all trips."""
    min_row_no, max_row_no, row_count = trips.agg(
        F.min("row_no"), F.max("row_no"), F.count("row_no")
    ).first()
    range_size = 2 * limit
    while row_count > limit and min_row_no + range_size < max_row_no:
        prefix = trips.filter(F.col("row_no") <= min_row_no + range_size)
        if prefix.count() >= limit:
            return prefix
        range_size *= 8
    return trips


def _head_by_file_order(trips: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows in file order. Later files are opened only for their row counts."""
    path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    file_counts = trips.groupBy(path.alias("path")).count()
    file_offsets = file_counts.selectExpr(
        "path", "sum(count) OVER (ORDER BY path) - count AS start"
    )
    last_path, last_offset = (
        file_offsets.filter(F.col("start") < limit)
        .agg(F.max("path"), F.max("start"))
        .first()
    )
    return trips.filter(
        (path <= last_path)
        & ((path < last_path) | (row_index < limit - (last_offset or 0)))
    )


def head_trips(trips: DataFrame, limit: int = 50_000) -> DataFrame:
    """Return the first ``limit`` trips, sorted by ``row_no`` (nulls last) if present, otherwise in file order.

    A plain top-k would read every column of every trip and send each partition's top rows to one task.
    Instead, the row numbers or files that hold enough trips are found first and pushed down to the scan.
    The result is gathered in a single task only if it is small enough to broadcast.
    """
    if limit < 0:
        raise ValueError("An extract cannot hold fewer than no trips.")
    if "row_no" in trips.columns:
        prefix = _head_by_row_number(trips, limit)
        order = [F.col("row_no").isNull(), F.col("row_no")]
    else:
        prefix = _head_by_file_order(trips, limit)
        order = [F.col("_metadata.file_path"), F.col("_metadata.row_index")]
    if limit <= MAX_BROADCAST_ROWS.get(trips.sparkSession):
        return prefix.orderBy(*order).limit(limit)
    ranked = number_rows(
        prefix.select(F.struct(*order).alias("place"), F.struct("*").alias("trip")),
        ["place"],
    )
    return (
        ranked.filter(F.col("row_rank") <= limit).orderBy("row_rank").select("trip.*")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's ordinal position and its exact row, missing and distinct counts.

    NaN counts as missing; empty strings do not. The table is scanned once.
    """
    column_stats = []
    for ordinal, field in enumerate(df.schema, start=1):
        value = df[f"`{field.name}`"]
        if isinstance(field.dataType, (DoubleType, FloatType)):
            value = nan_to_null(value)
        column_stats.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(ordinal).alias("column_no"),
                F.count("*").alias("row_count"),
                (F.count("*") - F.count(value)).alias("missing_count"),
                F.count_distinct(value).alias("distinct_count"),
            )
        )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
