"""Regression models for trip duration and fare.

Both targets roughly follow a power law in distance with a multiplicative hour-of-day effect, and
recorded values are sometimes several times too large. Both therefore use log-log linear regression,
which can be solved exactly in one pass over the trips.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.numbers import clamp, is_positive, positive_or_null
from tripstrata.functions.times import event_hour, is_weekend

# Clamp log values to these limits so that a bad value cannot dominate the fit or overflow.
# Miles and seconds have fixed limits. The target may be in any unit, so its limits are relative to its median.
_LOG_LIMITS = (-5.0, 12.0)
_LOG_REACH = 9.0
_RIDGE_PENALTY = 1e-3


def filter_usable_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with a pickup time and a positive distance and duration."""
    return trips.filter(
        F.col("pickup_datetime").isNotNull()
        & is_positive("trip_miles")
        & (F.col("trip_time") > 0)
    )


def _clamped_log(value: Column | str) -> Column:
    return clamp(F.log(value), *_LOG_LIMITS)


def _duration_features() -> list[Column]:
    log_miles = _clamped_log("trip_miles")
    has_speed = F.coalesce(F.col("speed").between(1, 200), F.lit(False))
    log_speed = F.when(has_speed, F.log("speed")).otherwise(0.0)
    return [log_miles, log_miles * log_miles, log_speed, has_speed.cast("double")]


def _fare_features() -> list[Column]:
    log_miles = _clamped_log("trip_miles")
    log_seconds = _clamped_log("trip_time")
    return [
        log_miles,
        log_seconds,
        log_miles * log_miles,
        log_seconds * log_seconds,
        log_miles * log_seconds,
    ]


@dataclass(frozen=True)
class TripRegression:
    """Regression model for the target column ``known``, populated by ``actual`` where ground truth exists."""

    known: str
    predicted: str
    actual: Callable[[], Column]
    features: Callable[[], list[Column]]

    def _with_features(self, trips: DataFrame) -> DataFrame:
        hour_one_hot = F.expr(
            "array(" + ", ".join(f"double(hour = {hour})" for hour in range(24)) + ")"
        )
        base_features = F.array(
            *self.features(), is_weekend("pickup_datetime").cast("double")
        )
        return trips.withColumn("hour", event_hour("pickup_datetime")).select(
            "row_no",
            self.actual().alias(self.known),
            array_to_vector(F.concat(base_features, hour_one_hot)).alias("features"),
        )

    def train(self, trips: DataFrame, model_dir: str) -> None:
        """Fit the model on usable trips with a non-null target, and save it."""
        training_data = self._with_features(filter_usable_trips(trips)).filter(
            F.col(self.known).isNotNull()
        )
        log_median = training_data.agg(
            F.percentile_approx(F.log(self.known), 0.5)
        ).first()[0]
        if log_median is None:
            raise ValueError(
                f"There is no usable trip with a {self.known} to train on."
            )
        label = clamp(F.log(self.known) - log_median, -_LOG_REACH, _LOG_REACH)
        estimator = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
        model = estimator.fit(training_data.select("features", label.alias("label")))
        model.write().overwrite().save(f"{model_dir}/regression")
        scale = trips.sparkSession.range(1, numPartitions=1).select(
            F.lit(log_median).alias("log_median")
        )
        scale.write.parquet(f"{model_dir}/scale", mode="overwrite")

    def score(self, trips: DataFrame, model_dir: str) -> DataFrame:
        """Return each usable trip's actual value, if any, and the saved model's finite, positive prediction."""
        (log_median,) = (
            trips.sparkSession.read.schema("log_median double")
            .parquet(f"{model_dir}/scale")
            .first()
        )
        model = LinearRegressionModel.load(f"{model_dir}/regression")
        scored = model.transform(self._with_features(filter_usable_trips(trips)))
        prediction = F.exp(
            log_median + clamp(F.col("prediction"), -_LOG_REACH, _LOG_REACH)
        )
        return scored.select("row_no", self.known, prediction.alias(self.predicted))


TRIP_TIME = TripRegression(
    "trip_time", "predicted_seconds", lambda: F.col("trip_time"), _duration_features
)
FARE = TripRegression(
    "known_fare",
    "predicted_fare",
    lambda: positive_or_null("base_passenger_fare"),
    _fare_features,
)
