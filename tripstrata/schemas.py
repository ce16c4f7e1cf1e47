"""Schemas for all tables that the library reads or writes."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _extend_schema(base: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``base`` with new columns appended and the types of matching columns overridden."""
    return _build_schema(**({field.name: field.dataType for field in base} | columns))


TRIP_RECORD = _build_schema(
    row_no=LongType(),
    hvfhs_license_num=StringType(),
    pickup_datetime=TimestampType(),
    pulocationid=IntegerType(),
    dolocationid=IntegerType(),
    trip_miles=DoubleType(),
    trip_time=LongType(),
    base_passenger_fare=DoubleType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    speed=DoubleType(),
    dispatch_note=StringType(),
)

TRIP_LINE = _build_schema(
    line_no=LongType(), file_name=StringType(), csv_line=StringType()
)

MESSAGE = _build_schema(
    topic_offset=LongType(),
    topic_partition=LongType(),
    broker_time=TimestampType(),
    payload=BinaryType(),
)

# JSON event payload. event_time is serialized as a string and parsed during bronze ingestion.
EVENT = _build_schema(
    vehicle_id=StringType(),
    event_time=StringType(),
    pickup_location_id=IntegerType(),
    dropoff_location_id=IntegerType(),
    trip_miles=DoubleType(),
    trip_time=DoubleType(),
    base_passenger_fare=DoubleType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    speed=DoubleType(),
)

# Bronze and silver share this schema.
BRONZE = _extend_schema(
    EVENT,
    event_time=TimestampType(),
    ingestion_time=TimestampType(),
    event_date=DateType(),
)

GOLD = _build_schema(
    vehicle_id=StringType(), avg_speed=DoubleType(), trip_count=LongType()
)

# Silver after a quarantine replay. The added columns are null for rows that needed no repair.
REPAIRED_SILVER = _extend_schema(
    BRONZE,
    repair=StringType(),
    reported_latitude=DoubleType(),
    reported_longitude=DoubleType(),
)

# Gold with the running sum and count needed to update the average incrementally.
RUNNING_GOLD = _extend_schema(
    GOLD,
    last_event_time=TimestampType(),
    speed_sum=DoubleType(),
    speed_count=LongType(),
)

# SCD Type 2 history of gold, with running totals, daily deltas (added_*) and the partition column (closed_on).
GOLD_HISTORY = _build_schema(
    vehicle_id=StringType(),
    valid_from=DateType(),
    valid_to=DateType(),
    avg_speed=DoubleType(),
    trip_count=LongType(),
    speed_sum=DoubleType(),
    speed_count=LongType(),
    added_trip_count=LongType(),
    added_speed_sum=DoubleType(),
    added_speed_count=LongType(),
    closed_on=StringType(),
)

ERASURE = _build_schema(
    layer=StringType(),
    event_date=DateType(),
    rows_before=LongType(),
    rows_after=LongType(),
    rows_erased=LongType(),
)

GEOMETRY = _build_schema(x=DoubleType(), y=DoubleType(), srid=IntegerType())

# Columns exported from silver to the serving table.
POINT = _build_schema(
    vehicle_id=StringType(),
    event_time=TimestampType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    speed=DoubleType(),
)

LABELLED_POINT = StructType(
    [StructField("id", LongType()), *POINT, StructField("district_name", StringType())]
)

SERVING = _extend_schema(LABELLED_POINT, geom=GEOMETRY)
BLOCK_INDEXED_SERVING = _extend_schema(SERVING, block_no=IntegerType())
SEARCH_HITS = _extend_schema(SERVING, distance_m=DoubleType(), row_rank=LongType())

DISTRICT = _build_schema(
    district_id=LongType(),
    district_name=StringType(),
    boundary=ArrayType(_build_schema(longitude=DoubleType(), latitude=DoubleType())),
)

SITE = _build_schema(
    site_id=LongType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    radius_m=DoubleType(),
)

SAVED_FILTER = _build_schema(
    filter_id=LongType(),
    vehicle_id=StringType(),
    speed_min=DoubleType(),
    speed_max=DoubleType(),
    date_from=DateType(),
    date_to=DateType(),
)

LATEST_POSITIONS = _extend_schema(POINT, ingestion_time=TimestampType())

# Aggregate tables that streaming jobs update with each micro-batch.
WINDOW_KPIS = _build_schema(
    window_start=TimestampType(),
    record_count=LongType(),
    vehicle_count=LongType(),
    mean_speed=DoubleType(),
    overdue_count=LongType(),
    speed_sum=DoubleType(),
    speed_count=LongType(),
    event_date=DateType(),
)

ZONE_DEMAND = _build_schema(
    pickup_location_id=IntegerType(),
    window_start=TimestampType(),
    trip_count=LongType(),
    total_fare=DoubleType(),
    event_date=DateType(),
)

SHIFTS = _build_schema(
    vehicle_id=StringType(),
    shift_start=TimestampType(),
    shift_end=TimestampType(),
    trip_count=LongType(),
    total_miles=DoubleType(),
    gap_seconds=LongType(),
)

# Effects table for the point speed model.
SPEED_EFFECTS = _build_schema(key=LongType(), effect=DoubleType())

EVENT_COLUMNS = tuple(EVENT.names)
POINT_COLUMNS = tuple(POINT.names)
