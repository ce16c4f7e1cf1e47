"""Prediction error metrics on held-out data."""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


def report_error(
    predictions: DataFrame, label_column: str, prediction_column: str
) -> dict[str, float | None]:
    """Log and return error metrics over the rows with a non-null label."""
    absolute_error = f"abs({prediction_column} - {label_column})"
    metrics_df = predictions.selectExpr(
        f"count({label_column}) AS rows",
        f"percentile_approx({absolute_error}, 0.5) AS median_absolute",
        f"avg({absolute_error}) AS mean_absolute",
        f"avg(pow({absolute_error}, 2)) AS mean_squared",
    )
    metrics = metrics_df.first().asDict()
    log.info("Error of %s on held-out rows: %s", prediction_column, metrics)
    return metrics
