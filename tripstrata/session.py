"""SparkSession factory with default settings for the library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# None of these settings is required for correctness; the jobs work with any session.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 timestamps have no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Clean up unreferenced checkpoints; long-running streams rely on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Let AQE coalesce partitions when caching small micro-batches.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Capturing the call site of a column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

DELTA_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map=SESSION_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
