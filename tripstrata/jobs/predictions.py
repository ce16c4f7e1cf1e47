"""Jobs that train on rows before a cutoff time, score the rows at or after it and report error metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata import schemas
from tripstrata.models import demand, point_speed, trip_regression
from tripstrata.models.evaluation import report_error
from tripstrata.operators.layers import filter_valid_events
from tripstrata.sources.tables import (
    Table,
    overwrite_layer,
    read_for_rebuild,
    read_layer,
)

ErrorMetrics = dict[str, float | None]


def _write_and_evaluate(
    predictions_df: DataFrame, target: Table, label_col: str, prediction_col: str
) -> ErrorMetrics:
    overwrite_layer(predictions_df, target)
    saved_df = read_layer(predictions_df.sparkSession, target, predictions_df.schema)
    return report_error(saved_df, label_col, prediction_col)


def _predict_trips(
    model: trip_regression.TripRegression,
    spark: SparkSession,
    trip_file: Table,
    cutoff: datetime,
    model_folder: str,
    target: Table,
) -> ErrorMetrics:
    trips_df = read_for_rebuild(
        spark, trip_file, schemas.TRIP_RECORD, target, Table(model_folder)
    )
    model.train(trips_df.filter(F.col("pickup_datetime") < cutoff), model_folder)
    predictions_df = model.score(
        trips_df.filter(F.col("pickup_datetime") >= cutoff), model_folder
    )
    return _write_and_evaluate(predictions_df, target, model.known, model.predicted)


def predict_trip_time(
    spark: SparkSession,
    trip_file: Table,
    cutoff: datetime,
    model_folder: str,
    target: Table,
) -> ErrorMetrics:
    """Train a trip duration model, and score later trips using the features available at pickup."""
    return _predict_trips(
        trip_regression.TRIP_TIME, spark, trip_file, cutoff, model_folder, target
    )


def predict_fare(
    spark: SparkSession,
    trip_file: Table,
    cutoff: datetime,
    model_folder: str,
    target: Table,
) -> ErrorMetrics:
    """Train a fare model, and score later trips to validate their fares and estimate missing ones."""
    return _predict_trips(
        trip_regression.FARE, spark, trip_file, cutoff, model_folder, target
    )


def predict_point_speed(
    spark: SparkSession,
    source: Table,
    cutoff: datetime,
    model_folder: str,
    target: Table,
) -> ErrorMetrics:
    """Train a speed model on location and time, and score later points, including those with no reported speed."""
    points_df = read_for_rebuild(
        spark, source, schemas.SERVING, target, Table(model_folder)
    )
    point_speed.train(points_df.filter(F.col("event_time") < cutoff), model_folder)
    predictions_df = point_speed.score(
        points_df.filter(F.col("event_time") >= cutoff), model_folder
    )
    return _write_and_evaluate(predictions_df, target, "known_speed", "predicted_speed")


def forecast_zone_demand(
    spark: SparkSession,
    source: Table,
    week_start: datetime,
    target: Table,
    weeks: int = 3,
) -> ErrorMetrics:
    """Forecast each zone's hourly pickups for one week from the preceding weeks."""
    valid_df = filter_valid_events(
        read_for_rebuild(spark, source, schemas.BRONZE, target)
    )
    forecast_df = demand.forecast_zone_demand(valid_df, week_start, weeks)
    return _write_and_evaluate(forecast_df, target, "actual_trips", "forecast_trips")
