"""Jobs that write reports for planners and topic maintainers, and return a summary of each."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata import schemas
from tripstrata.jobs.trips import scan_trips
from tripstrata.operators import drift, duties, rebalancing
from tripstrata.sources.tables import (
    Table,
    overwrite_layer,
    read_for_rebuild,
    read_layer,
    require_disjoint_paths,
)


def _write_and_read_back(df: DataFrame, target: Table) -> DataFrame:
    overwrite_layer(df, target)
    return read_layer(df.sparkSession, target, df.schema)


def report_schema_drift(
    spark: SparkSession, archive: Table, target: Table
) -> DataFrame:
    """Overwrite the daily report of keys and types in archived messages, and return those added after the first day."""
    report_df = _write_and_read_back(
        drift.topic_schema_drift(
            read_for_rebuild(spark, archive, schemas.MESSAGE, target)
        ),
        target,
    )
    is_after_first_day = (
        F.col("broker_date") > report_df.agg(F.min("broker_date")).scalar()
    )
    return report_df.filter(F.col("is_new") & is_after_first_day).orderBy(
        F.desc("broker_date"), F.desc("message_count")
    )


def plan_duties(
    spark: SparkSession,
    trip_file: Table,
    target: Table,
    wait_seconds: int = duties.MAX_WAIT_SECONDS,
) -> DataFrame:
    """Assign all trips to the fewest vehicle duties, overwrite ``target``, and return trip and duty counts."""
    require_disjoint_paths(spark, trip_file.path, target.path)
    duties_df = _write_and_read_back(
        duties.assign_min_fleet_duties(scan_trips(spark, trip_file), wait_seconds),
        target,
    )
    return duties_df.selectExpr(
        "count(*) AS trip_count",
        "count_if(trip_no = 1) AS duty_count",
        "max(trip_no) AS longest",
    )


def plan_empty_moves(spark: SparkSession, trip_file: Table, target: Table) -> DataFrame:
    """Overwrite the daily minimum-distance plan of empty moves between zones, and return vehicles and metres per day."""
    require_disjoint_paths(spark, trip_file.path, target.path)
    surplus_zones_df = _write_and_read_back(
        rebalancing.plan_empty_moves(scan_trips(spark, trip_file)), target
    ).filter("surplus > 0")
    return (
        surplus_zones_df.groupBy("trip_date", "day_distance_m")
        .agg(F.sum("surplus").alias("vehicles"))
        .orderBy("trip_date")
    )
