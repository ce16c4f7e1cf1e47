"""Trip anomaly scores for a review queue.

Values are scored in context: duration and fare relative to distance, and position relative to the
pickup zone's median position. A long, slow and expensive trip is therefore normal, while a short
and expensive one is not. Features are scaled by median and IQR, so outliers do not mask each other.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.numbers import is_positive, positive_or_null
from tripstrata.functions.validity import passes
from tripstrata.operators.joins import join_lookup
from tripstrata.operators.layers import filter_valid_coordinates
from tripstrata.sources.workspace import checkpoint_df

# Fixed deviations, in standard deviations, assigned to invalid and missing values.
INVALID_VALUE_DEVIATION = 8.0
MISSING_VALUE_DEVIATION = 2.0

_STANDARD_NORMAL_IQR = 1.349
_MIN_SCALE = 0.01
_KM_PER_DEGREE = 111.2
_MAX_SPEED = 1e6


@dataclass(frozen=True)
class _AnomalyFeature:
    """A feature that contributes to a trip's anomaly score.

    ``signal`` is approximately normally distributed, and null where it cannot be computed. ``is_sound``
    is false for invalid values. If ``is_one_sided`` is set, only high signal values are anomalous.
    """

    name: str
    columns: tuple[str, ...]
    is_sound: Column
    signal: Column
    is_one_sided: bool = False

    def sound_signal(self) -> Column:
        return F.when(self.is_sound, self.signal)

    def deviation(self, quartiles: list[float] | None) -> Column:
        q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
        scale = max((q3 - q1) / _STANDARD_NORMAL_IQR, _MIN_SCALE)
        z_score = F.coalesce((self.signal - median) / scale, F.lit(0.0))
        is_missing = F.expr(
            " OR ".join(f"{name} IS NULL OR isnan({name})" for name in self.columns)
        )
        return (
            F.when(is_missing, MISSING_VALUE_DEVIATION)
            .when(~self.is_sound, INVALID_VALUE_DEVIATION)
            .otherwise(
                F.greatest(z_score, F.lit(0.0)) if self.is_one_sided else z_score
            )
        )


def _with_zone_centre(trips: DataFrame) -> DataFrame:
    """Add the median position of the trip's pickup zone, if it has one."""
    medians = (
        F.percentile_approx(name, 0.5, 1000).alias(f"usual_{name}")
        for name in ("latitude", "longitude")
    )
    centres = checkpoint_df(
        filter_valid_coordinates(trips)
        .filter("pulocationid > 0")
        .groupBy("pulocationid")
        .agg(*medians)
    )
    return join_lookup(trips, centres, ["pulocationid"], "left", centres.count())


def _build_anomaly_features(trips: DataFrame) -> list[_AnomalyFeature]:
    source_columns = {
        "miles": "trip_miles",
        "duration": "trip_time",
        "fare": "base_passenger_fare",
    }
    log_values = {
        feature: F.log(positive_or_null(column))
        for feature, column in source_columns.items()
    }
    # Duration and fare follow a power law in distance, so regress out distance in log space.
    log_miles = log_values["miles"]
    slopes = trips.agg(
        F.regr_slope(log_values["duration"], log_miles),
        F.regr_slope(log_values["fare"], log_miles),
    ).first()
    for feature, slope in zip(("duration", "fare"), slopes):
        log_values[feature] -= (slope or 0.0) * log_miles
    km_from_centre = F.expr(
        f"{_KM_PER_DEGREE} * hypot(latitude - usual_latitude,"
        " (180 - abs(180 - abs(longitude - usual_longitude))) * cos(radians(usual_latitude)))"
    )
    position_columns = ("latitude", "longitude")
    return [
        *(
            _AnomalyFeature(
                feature, (column,), is_positive(column), log_values[feature]
            )
            for feature, column in source_columns.items()
        ),
        _AnomalyFeature(
            "speed", ("speed",), F.col("speed").between(0, _MAX_SPEED), F.col("speed")
        ),
        _AnomalyFeature(
            "position",
            position_columns,
            passes(*position_columns),
            F.log1p(km_from_centre),
            is_one_sided=True,
        ),
    ]


def trip_anomaly_scores(trips: DataFrame) -> DataFrame:
    """Return each trip's ``anomaly_score``, its ``main_reason`` and the deviation of each feature.

    The score is the Euclidean norm of the deviations. A typical trip scores about 2, and scores of
    about 6 or more warrant review.
    """
    features = _build_anomaly_features(trips)
    trips_with_centres = _with_zone_centre(trips)
    feature_quartiles = trips_with_centres.agg(
        *(
            F.percentile_approx(f.sound_signal(), [0.25, 0.5, 0.75], 1000)
            for f in features
        )
    ).first()
    deviations = {
        f"{f.name}_deviation": f.deviation(quartiles)
        for f, quartiles in zip(features, feature_quartiles)
    }
    sum_of_squares = " + ".join(f"pow({name}, 2)" for name in deviations)
    magnitude_structs = ", ".join(
        f"struct(abs({f.name}_deviation) AS size, '{f.name}' AS aspect)"
        for f in features
    )
    return trips_with_centres.withColumns(deviations).selectExpr(
        "row_no",
        f"sqrt({sum_of_squares}) AS anomaly_score",
        f"greatest({magnitude_structs}).aspect AS main_reason",
        *deviations,
    )
