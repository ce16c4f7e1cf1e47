"""Plans that train models on rows before a time cutoff and score the remaining rows."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tripstrata.jobs import predictions
from tripstrata.models import anomalies
from tripstrata.plans.data_folder import DataFolder
from tripstrata.sources.tables import read_layer

TRIP_SCORING_CUTOFF = datetime(2025, 5, 22, tzinfo=UTC)
POINT_SCORING_CUTOFF = datetime(2025, 2, 24, tzinfo=UTC)
FORECAST_WEEK_START = datetime(2025, 3, 24, tzinfo=UTC)


def _predict(
    data: DataFolder, job: Callable, table_name: str, cutoff: datetime
) -> DataFrame:
    lake = data.workspace(job.__name__)
    job(
        data.spark,
        data.table(table_name),
        cutoff,
        lake.folder("model"),
        lake.table("predictions"),
    )
    return read_layer(data.spark, lake.table("predictions"))


def predict_trip_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual duration and the duration predicted at pickup for each holdout trip."""
    data = DataFolder(spark, data_dir)
    return _predict(
        data, predictions.predict_trip_time, "trip_records", TRIP_SCORING_CUTOFF
    )


def predict_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fares for holdout trips, including actual fares where available."""
    data = DataFolder(spark, data_dir)
    return _predict(data, predictions.predict_fare, "trip_records", TRIP_SCORING_CUTOFF)


def predict_point_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict speeds for holdout points from location and time, including actual speeds where available."""
    data = DataFolder(spark, data_dir)
    return _predict(
        data, predictions.predict_point_speed, "gps_points", POINT_SCORING_CUTOFF
    )


def forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast hourly pickups per zone for the last week, training on the prior three weeks."""
    data = DataFolder(spark, data_dir)
    target = data.workspace("forecast").table("forecast")
    predictions.forecast_zone_demand(
        spark, data.table("bronze_events"), FORECAST_WEEK_START, target
    )
    return read_layer(spark, target)


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's anomaly score and the feature that drives it."""
    return anomalies.trip_anomaly_scores(
        DataFolder(spark, data_dir).read("trip_records")
    )
