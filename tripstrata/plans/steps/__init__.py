"""Individual steps of the larger jobs, for inspecting the output of each transformation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.functions import geodesy, times
from tripstrata.operators import dashboard, events, layers, radius, serving, trips
from tripstrata.plans.dashboard import FLEET_WEEK
from tripstrata.plans.data_folder import DataFolder
from tripstrata.schemas import POINT_COLUMNS
from tripstrata.sources.csv_files import split_trip_lines

_MESSAGE_KEY = ("topic_partition", "topic_offset")


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).points().select("id", *POINT_COLUMNS)


def scan_trips_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the daily CSV records into event fields without filling defaults."""
    return trips.normalize_trips(
        split_trip_lines(DataFolder(spark, data_dir).read("trip_csv"))
    )


def normalize_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and cast the trip columns to match the event fields."""
    return trips.normalize_trips(DataFolder(spark, data_dir).read("trip_records"))


def fill_trip_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize trips and fill missing zones, miles, durations and fares with defaults."""
    return trips.fill_trip_defaults(normalize_trips(spark, data_dir))


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON payload that would be published for each trip."""
    messages = events.encode_events(fill_trip_defaults(spark, data_dir))
    return messages.select(events.decode_payload().alias("message"))


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message payload to a string, or null if it is not valid UTF-8."""
    messages = DataFolder(spark, data_dir).read("gps_raw")
    return messages.select(*_MESSAGE_KEY, events.decode_payload().alias("message"))


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into event fields, leaving ``event_time`` as a string."""
    return events.parse_events(
        DataFolder(spark, data_dir).read("gps_raw"), keep=_MESSAGE_KEY
    )


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's raw and parsed event time, with its UTC date and hour."""
    raw_times = parse_events(spark, data_dir).select(
        *_MESSAGE_KEY, F.col("event_time").alias("time_text")
    )
    return raw_times.withColumn(
        "event_time", times.parse_event_time("time_text")
    ).withColumns({"event_date": times.event_date(), "event_hour": times.event_hour()})


def require_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop bronze rows with a null vehicle ID or event time."""
    return layers.drop_null_keys(DataFolder(spark, data_dir).read("bronze_events"))


def valid_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter bronze to rows with coordinates in the valid range."""
    return layers.filter_valid_coordinates(
        DataFolder(spark, data_dir).read("bronze_events")
    )


def vehicle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average speed and trip count per vehicle from valid bronze rows without materializing a layer."""
    return layers.vehicle_summary(DataFolder(spark, data_dir).silver())


def serving_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the five silver columns exported to the serving table."""
    return serving.serving_projection(DataFolder(spark, data_dir).silver())


def has_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the serving table to points with both latitude and longitude."""
    return dashboard.has_coordinates(_points(spark, data_dir))


def filter_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the serving table to the largest fleet's vehicle ID."""
    return dashboard.filter_vehicle(_points(spark, data_dir), FLEET_WEEK.vehicle_id)


def filter_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the serving table to speeds between 30 and 50."""
    return dashboard.filter_speed(
        _points(spark, data_dir), FLEET_WEEK.speed_min, FLEET_WEEK.speed_max
    )


def filter_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the serving table to a one-week date range."""
    return dashboard.filter_dates(
        _points(spark, data_dir), FLEET_WEEK.date_from, FLEET_WEEK.date_to
    )


def within_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each point is within the default search radius; null if it has no coordinates."""
    latitude, longitude = map(F.lit, radius.DEFAULT_CENTRE)
    is_within = geodesy.within_distance(
        F.col("geom"), geodesy.make_point(longitude, latitude), radius.DEFAULT_METRES
    )
    return serving.with_geometry(_points(spark, data_dir)).select(
        "id", is_within.alias("is_within")
    )


def format_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the tooltip values for each point with coordinates."""
    formatted_points = dashboard.format_values(
        dashboard.load_points(DataFolder(spark, data_dir).points())
    )
    return formatted_points.select(
        "id", "latitude_text", "longitude_text", "speed_text"
    )
