"""Jobs that export data for external use: anonymized trip statistics, and tracks for mapping tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.jobs.dashboard import PointSource, read_served
from tripstrata.jobs.trips import scan_trips
from tripstrata.operators import anonymity, thinning
from tripstrata.sources.geojson import read_tracks, write_tracks
from tripstrata.sources.tables import Table, overwrite_layer, require_disjoint_paths


def release_anonymous_trips(
    spark: SparkSession,
    trip_file: Table,
    target: Table,
    min_vehicles: int = anonymity.MIN_VEHICLES,
) -> DataFrame:
    """Overwrite ``target`` with trip aggregates of at least ``min_vehicles`` vehicles each, and count trips per grain.

    Location and time are generalized only as far as each group requires. The table contains no vehicle ids,
    positions or notes. The returned summary also counts the suppressed trips.
    """
    require_disjoint_paths(spark, trip_file.path, target.path)
    groups_df = anonymity.generalize_trips(scan_trips(spark, trip_file), min_vehicles)
    overwrite_layer(groups_df.filter(F.col("grain") != anonymity.WITHHELD), target)
    return groups_df.groupBy("grain").agg(
        F.count("*").alias("group_count"), F.sum("trip_count").alias("trip_count")
    )


def export_vehicle_tracks(
    spark: SparkSession,
    source: PointSource,
    geojson_folder: str,
    error_degrees: float = thinning.DEFAULT_ERROR_DEGREES,
) -> DataFrame:
    """Overwrite the GeoJSON export of each vehicle's simplified daily track, and count the points read and kept."""
    write_tracks(
        thinning.simplify_tracks(
            read_served(spark, source, geojson_folder), error_degrees
        ),
        geojson_folder,
    )
    return read_tracks(spark, geojson_folder).selectExpr(
        "count(*) AS track_count",
        "coalesce(sum(point_count), 0) AS points_read",
        "coalesce(sum(size(kept_ids)), 0) AS points_kept",
    )
