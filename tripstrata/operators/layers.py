"""Transformations from the bronze layer to silver and gold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.numbers import finite_or_null, total
from tripstrata.functions.times import event_date
from tripstrata.functions.validity import failed_rules, passes
from tripstrata.schemas import EVENT_COLUMNS

# Rows with the same EVENT_KEY are versions of one event; the latest sorts highest by VERSION_ORDER.
EVENT_KEY = ("vehicle_id", "event_time", "latitude", "longitude")
VERSION_ORDER = (
    "ingestion_time",
    "speed",
    "base_passenger_fare",
    "trip_miles",
    "trip_time",
    "pickup_location_id",
    "dropoff_location_id",
)


def drop_null_keys(events: DataFrame) -> DataFrame:
    """Drop rows with a null vehicle id or event time. An empty id is valid."""
    return events.filter(passes("vehicle_id", "event_time"))


def filter_valid_coordinates(events: DataFrame) -> DataFrame:
    """Keep rows with latitude and longitude in range, bounds inclusive. Null and NaN are invalid."""
    return events.filter(passes("latitude", "longitude"))


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep rows that pass the silver validation rules. Speeds, fares and duplicates are not checked."""
    return events.filter(passes())


def get_rejected_events(events: DataFrame) -> DataFrame:
    """Return exactly the rows that ``filter_valid_events`` drops, with their failed rules."""
    return events.filter(~passes().eqNullSafe(True)).withColumn(
        "failed_rules", failed_rules()
    )


def get_latest_versions(silver: DataFrame) -> DataFrame:
    """Deduplicate to the latest version of each event, with its row count as ``version_count``.

    Uses an aggregate rather than a window, so partial aggregation collapses duplicates before the shuffle.
    """
    latest = F.max(F.struct(*VERSION_ORDER)).alias("latest")
    versions = silver.groupBy(*EVENT_KEY).agg(
        latest, F.count("*").alias("version_count")
    )
    flattened = versions.select(*EVENT_KEY, "latest.*", "version_count")
    return flattened.select(*EVENT_COLUMNS, "ingestion_time", "version_count")


def vehicle_summary(silver: DataFrame) -> DataFrame:
    """Build the gold summary per vehicle: mean non-null speed (NaN if any speed is NaN) and row count."""
    return silver.groupBy("vehicle_id").agg(
        F.avg("speed").alias("avg_speed"), F.count("*").alias("trip_count")
    )


def vehicle_daily_summary(silver: DataFrame) -> DataFrame:
    """Aggregate row count, speed, miles and fares per vehicle and UTC date, ignoring non-finite values."""
    return silver.groupBy("vehicle_id", event_date().alias("event_date")).agg(
        F.count("*").alias("trip_count"),
        F.avg(finite_or_null("speed")).alias("avg_speed"),
        F.max(finite_or_null("speed")).alias("max_speed"),
        total(finite_or_null("trip_miles")).alias("total_miles"),
        total(finite_or_null("base_passenger_fare")).alias("total_fare"),
    )
