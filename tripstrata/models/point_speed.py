"""Additive model of expected speed by location and time.

A prediction is the median speed plus effects for the hour, neighbourhood, street block and vehicle.
Effects are fitted sequentially as shrunken means of the residuals, so each needs a single
aggregation, and an unseen location or vehicle has an effect of zero.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.numbers import clamp, is_finite
from tripstrata.functions.times import event_hour, is_weekend
from tripstrata.operators.joins import join_lookup
from tripstrata.operators.layers import filter_valid_coordinates
from tripstrata.schemas import SPEED_EFFECTS
from tripstrata.sources.tables import Table, overwrite_layer, read_layer
from tripstrata.sources.workspace import checkpoint_df

# Prior strength: each effect is shrunk as if it had this many extra rows with a residual of zero.
_PRIOR_ROWS = 8
# Residuals are clipped to this many interquartile ranges.
_RESIDUAL_LIMIT = 1.5


def _feature_keys() -> dict[str, Column]:
    def hash_grid_cell(cells_per_degree: int) -> Column:
        return F.expr(
            f"xxhash64(floor(latitude * {cells_per_degree}), floor(longitude * {cells_per_degree}))"
        )

    return {
        "hour": F.xxhash64(event_hour(), is_weekend()),
        "neighbourhood": hash_grid_cell(20),
        "block": hash_grid_cell(100),
        "vehicle": F.xxhash64("vehicle_id"),
    }


def _prepare_readings(points: DataFrame) -> DataFrame:
    valid_points = filter_valid_coordinates(points).filter(
        F.col("event_time").isNotNull()
    )
    known_speed = F.when(is_finite("speed") & (F.col("speed") >= 0), F.col("speed"))
    key_columns = (key.alias(feature) for feature, key in _feature_keys().items())
    return valid_points.select("id", known_speed.alias("known_speed"), *key_columns)


def _add_effect(readings: DataFrame, model_dir: str, feature: str) -> DataFrame:
    effects = read_layer(
        readings.sparkSession, Table(f"{model_dir}/{feature}"), SPEED_EFFECTS
    )
    joined = join_lookup(
        readings, effects.toDF(feature, "effect"), [feature], "left", effects.count()
    )
    return joined.withColumn("expected", F.expr("expected + coalesce(effect, 0)")).drop(
        "effect"
    )


def train(points: DataFrame, model_dir: str) -> None:
    """Fit the model on points with a finite, non-negative speed and save its tables."""
    # Each feature needs a pass over the data, so checkpoint the few required columns to avoid rereading the source.
    readings = checkpoint_df(
        _prepare_readings(points).filter(F.col("known_speed").isNotNull()).drop("id")
    )
    quartiles = readings.agg(
        F.percentile_approx("known_speed", [0.25, 0.5, 0.75])
    ).first()[0]
    if quartiles is None:
        raise ValueError("There is no point with a known speed to train on.")
    q1, median, q3 = quartiles
    max_residual = max(_RESIDUAL_LIMIT * (q3 - q1), 1.0)
    baseline = points.sparkSession.range(1, numPartitions=1).select(
        F.lit(median).alias("effect")
    )
    overwrite_layer(baseline, Table(f"{model_dir}/baseline"))

    readings = readings.withColumn("expected", F.lit(median))
    residual = clamp(
        F.col("known_speed") - F.col("expected"), -max_residual, max_residual
    )
    for feature in _feature_keys():
        effects = readings.groupBy(F.col(feature).alias("key")).agg(
            (F.sum(residual) / (F.count("*") + _PRIOR_ROWS)).alias("effect")
        )
        overwrite_layer(effects, Table(f"{model_dir}/{feature}"))
        readings = _add_effect(readings, model_dir, feature)


def score(points: DataFrame, model_dir: str) -> DataFrame:
    """Return the observed speed, if any, and the saved model's prediction per point with a valid location and time."""
    baseline = read_layer(
        points.sparkSession, Table(f"{model_dir}/baseline"), SPEED_EFFECTS
    )
    readings = _prepare_readings(points).withColumn(
        "expected", F.lit(baseline.first()["effect"])
    )
    for feature in _feature_keys():
        readings = _add_effect(readings, model_dir, feature)
    return readings.selectExpr(
        "id", "known_speed", "greatest(expected, 0) AS predicted_speed"
    )
