"""Transformations for building the serving table from silver and maintaining it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.geodesy import make_point
from tripstrata.operators.joins import join_null_safe
from tripstrata.schemas import POINT_COLUMNS, SERVING
from tripstrata.settings import get_parallelism


def serving_projection(silver_df: DataFrame) -> DataFrame:
    """Select the five columns that define a point."""
    return silver_df.select(*POINT_COLUMNS)


def assign_point_ids(
    points: DataFrame, start: int = 1, is_shuffled: bool = False
) -> DataFrame:
    """Assign each row a unique ``id`` of at least ``start``, in parallel and without a shuffle.

    With n partitions, each takes every n-th id. This leaves gaps, but far smaller ones than the 2^33 per
    partition of ``monotonically_increasing_id``, which would exhaust the ids in a few thousand large appends.
    Set ``is_shuffled`` if the input comes from a shuffle, as counting its partitions would run it twice.
    """
    num_partitions = (
        get_parallelism(points.sparkSession)
        if is_shuffled
        else max(points.rdd.getNumPartitions(), 1)
    )
    indexed_df = points.coalesce(num_partitions).withColumn(
        "id", F.monotonically_increasing_id()
    )
    return indexed_df.withColumn(
        "id",
        F.expr(
            f"{start}L + (id & {(1 << 33) - 1}L) * {num_partitions} + shiftright(id, 33)"
        ),
    )


def with_geometry(points: DataFrame) -> DataFrame:
    """Set ``geom`` from the coordinates, overwriting any existing value; null if they are invalid."""
    return points.withColumn("geom", make_point("longitude", "latitude"))


def to_serving_rows(
    silver_df: DataFrame, first_id: int, is_shuffled: bool = False
) -> DataFrame:
    """Convert silver rows to serving rows with ids, geometry and a null ``district_name``."""
    points = with_geometry(
        assign_point_ids(serving_projection(silver_df), first_id, is_shuffled)
    )
    return points.withColumn("district_name", F.lit(None).cast("string")).select(
        *SERVING.names
    )


def next_point_id(serving_df: DataFrame) -> int:
    max_id = serving_df.agg(F.max("id")).first()[0]
    return 1 if max_id is None else max_id + 1


def find_unserved_points(silver_df: DataFrame, serving_df: DataFrame) -> DataFrame:
    """Return the distinct silver points missing from the serving table, using null-safe equality.

    Aggregating the union replaces a distinct and an anti-join with a single shuffle, and partial
    aggregation collapses heavily duplicated rows on either side before that shuffle.
    """
    combined_df = serving_projection(silver_df).withColumn("is_served", F.lit(False))
    combined_df = combined_df.union(
        serving_projection(serving_df).withColumn("is_served", F.lit(True))
    )
    points = combined_df.groupBy(*POINT_COLUMNS).agg(
        F.max("is_served").alias("is_served")
    )
    return points.filter(~F.col("is_served")).drop("is_served")


def deduplicate_points(serving_df: DataFrame) -> DataFrame:
    """Deduplicate on the five point columns, keeping the lowest id and adding ``removed_count``."""
    first_record = F.min_by(F.struct("id", "district_name", "geom"), "id").alias(
        "first"
    )
    deduplicated_df = serving_df.groupBy(*POINT_COLUMNS).agg(
        first_record, (F.count("*") - 1).alias("removed_count")
    )
    flattened_df = deduplicated_df.select(*POINT_COLUMNS, "first.*", "removed_count")
    return flattened_df.select(*SERVING.names, "removed_count")


def geometry_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return each id's new ``geom`` and whether it differs from the previous value."""
    previous_geometries = before_df.filter(F.col("geom").isNotNull()).select(
        "id", F.col("geom").alias("stored")
    )
    joined_df = join_null_safe(
        after_df.select("id", "geom"), previous_geometries, ["id"]
    )
    return joined_df.select(
        "id", "geom", (~F.col("geom").eqNullSafe(F.col("stored"))).alias("changed")
    )
