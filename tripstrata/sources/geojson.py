"""Tracks as newline-delimited GeoJSON: one feature per line, readable by map tools and splittable by Spark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.functions.times import time_text

_TIMESTAMP_COLUMNS = ("started_at", "ended_at")
_FEATURE_SCHEMA = (
    "geometry struct<type: string, coordinates: string>, properties struct<vehicle_id: string, event_date: string,"
    " point_count: long, started_at: string, ended_at: string, kept_ids: array<long>>"
)


def write_tracks(tracks: DataFrame, path: str) -> None:
    """Overwrite a directory with a LineString for each track's ``path``, or a Point if it has one position."""

    def geometry_sql(geometry_type: str, coordinates: str) -> str:
        return (
            f"to_json(struct('{geometry_type}' AS type, {coordinates} AS coordinates))"
        )

    iso_times = {
        name: F.concat(F.replace(time_text(name), F.lit(" "), F.lit("T")), F.lit("Z"))
        for name in _TIMESTAMP_COLUMNS
    }
    features = tracks.withColumns(
        iso_times | {"event_date": F.col("event_date").cast("string")}
    ).select(
        F.concat(
            F.lit('{"type":"Feature","geometry":'),
            F.expr(
                f"IF(size(path) = 1, {geometry_sql('Point', 'path[0]')}, {geometry_sql('LineString', 'path')})"
            ),
            F.lit(',"properties":'),
            F.to_json(F.struct(*tracks.drop("path").columns)),
            F.lit("}"),
        )
    )
    features.write.mode("overwrite").text(path)


def read_tracks(spark: SparkSession, path: str) -> DataFrame:
    """Read tracks written by ``write_tracks``."""
    coordinates = F.expr(
        "IF(geometry.type = 'Point', '[' || geometry.coordinates || ']', geometry.coordinates)"
    )
    features = spark.read.json(path, _FEATURE_SCHEMA, mode="FAILFAST")
    tracks = features.select(
        "properties.*", F.from_json(coordinates, "array<array<double>>").alias("path")
    )
    column_types = {"event_date": "date"} | dict.fromkeys(
        _TIMESTAMP_COLUMNS, "timestamp"
    )
    return tracks.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in column_types.items()}
    )
