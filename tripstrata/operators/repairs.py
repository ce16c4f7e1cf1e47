"""Suggested corrections for missing or malformed values. These functions do not modify any table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.geodesy import make_point, position
from tripstrata.functions.numbers import is_finite
from tripstrata.functions.validity import passes
from tripstrata.operators.joins import join_lookup
from tripstrata.operators.layers import filter_valid_coordinates
from tripstrata.operators.quantiles import collapse_tails, values_at_ranks
from tripstrata.schemas import BRONZE, REPAIRED_SILVER
from tripstrata.sources.workspace import checkpoint_df

# Cells of about 430 m, 1.7 km and 7 km: each level is a right shift, in bits, of the finest cell index.
_CELLS_PER_DEGREE = 256
_COARSENING_LEVELS = (0, 2, 4)


def find_vehicle_id_variants(events: DataFrame) -> DataFrame:
    """Find ids that differ from a more frequent id only in case, surrounding spaces or Unicode form.

    Ids are compared exactly everywhere else, so each variant splits a vehicle's metrics across ids.
    """
    id_counts = (
        events.filter(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(F.count("*").alias("row_count"))
        .withColumn("plain", F.collate(F.trim("vehicle_id"), "UNICODE_CI"))
    )
    canonical_ids = id_counts.groupBy("plain").agg(
        F.expr("min(struct(-row_count AS rank, vehicle_id)) AS usual")
    )
    return (
        id_counts.join(canonical_ids, "plain")
        .filter("vehicle_id != usual.vehicle_id")
        .selectExpr(
            "vehicle_id",
            "row_count",
            "usual.vehicle_id AS usual_id",
            "-usual.rank AS usual_row_count",
        )
    )


def infer_pickup_zones(trips: DataFrame) -> DataFrame:
    """Impute missing pickup zones for trips with valid coordinates, using the most common zone nearby.

    Uses the smallest grid cell containing trips with a known zone, breaking ties by lowest zone id.
    ``support`` is the number of those trips and ``agreement`` is the fraction with the chosen zone.
    The zone and both metrics are null if there are no such trips.
    """
    cell_keys = ["coarsening", "y", "x"]
    gridded_trips = filter_valid_coordinates(trips).selectExpr(
        "row_no",
        "pulocationid",
        f"floor(latitude * {_CELLS_PER_DEGREE}) AS y",
        f"floor(longitude * {_CELLS_PER_DEGREE}) AS x",
    )

    def explode_grid_levels(df: DataFrame) -> DataFrame:
        exploded_df = df.withColumn(
            "coarsening", F.explode(F.lit(list(_COARSENING_LEVELS)))
        )
        return exploded_df.withColumns(
            {axis: F.expr(f"shiftright({axis}, coarsening)") for axis in "yx"}
        )

    zone_counts = explode_grid_levels(
        gridded_trips.filter("pulocationid > 0")
        .groupBy("y", "x", "pulocationid")
        .count()
    )
    most_common_zones = checkpoint_df(
        zone_counts.groupBy(*cell_keys, "pulocationid")
        .agg(F.sum("count").alias("votes"))
        .groupBy(*cell_keys)
        .agg(
            F.expr(
                "struct(min_by(pulocationid, struct(-votes, pulocationid)) AS pulocationid,"
                " sum(votes) AS support, max(votes) / sum(votes) AS agreement) AS verdict"
            )
        )
    )
    trips_missing_zone = explode_grid_levels(
        gridded_trips.filter("pulocationid IS NULL OR pulocationid <= 0")
    )
    return (
        join_lookup(
            trips_missing_zone,
            most_common_zones,
            cell_keys,
            "left",
            most_common_zones.count(),
        )
        .groupBy("row_no")
        .agg(
            F.expr("min_by(verdict, IF(verdict IS NULL, NULL, coarsening)) AS verdict")
        )
        .select("row_no", "verdict.*")
    )


def _median_positions(positions: DataFrame, zone_col: str) -> DataFrame:
    unpivoted_df = positions.selectExpr(
        zone_col, "stack(2, 'x', longitude, 'y', latitude) AS (axis, degrees)"
    )
    medians = values_at_ranks(
        unpivoted_df, [zone_col, "axis"], F.col("degrees"), {"median": "(n + 1) div 2"}
    )
    x, y = (F.max(F.when(F.col("axis") == axis, F.col("median"))) for axis in "xy")
    return checkpoint_df(medians.groupBy(zone_col).agg(position(x, y).alias("centre")))


def zone_centres(df: DataFrame, zone_col: str) -> DataFrame:
    """Return the ``centre`` (lower median latitude and longitude) of each positive zone id with valid coordinates.

    Coordinates have high cardinality, so only those near a zone's approximate median are ranked.
    Falls back to ranking all values if that misses any median.
    """
    coordinate_cols = ["latitude", "longitude"]
    positions = checkpoint_df(
        filter_valid_coordinates(df)
        .filter(F.col(zone_col) > 0)
        .select(zone_col, *coordinate_cols)
    )
    centres = _median_positions(
        collapse_tails(positions, [zone_col], coordinate_cols), zone_col
    )
    non_finite_centres = centres.filter(
        ~(is_finite("centre.x") & is_finite("centre.y"))
    )
    return (
        centres
        if non_finite_centres.isEmpty()
        else _median_positions(positions, zone_col)
    )


def repair_positions(rejected_df: DataFrame, centres: DataFrame) -> DataFrame:
    """Repair the positions of rejected events, recording the ``repair`` method and reported coordinates.

    Coordinates are ``swapped`` if that puts both in range; otherwise the pickup's ``zone_centre`` is used.
    Events with no applicable repair, or without a vehicle id or event time, keep their coordinates.
    """
    swapped_point = make_point("latitude", "longitude")
    repair_method = F.when(swapped_point.isNotNull(), "swapped").when(
        F.col("centre").isNotNull(), "zone_centre"
    )
    repaired_position = F.coalesce(swapped_point.dropFields("srid"), "centre")
    joined_df = join_lookup(
        rejected_df, centres, ["pickup_location_id"], "left", centres.count()
    )
    labelled_df = joined_df.withColumn(
        "repair", F.when(passes("vehicle_id", "event_time"), repair_method)
    )
    column_updates = {}
    for name, axis in (("latitude", "y"), ("longitude", "x")):
        column_updates[f"reported_{name}"] = F.col(name)
        column_updates[name] = F.when(F.col("repair").isNull(), F.col(name)).otherwise(
            repaired_position[axis]
        )
    return labelled_df.withColumns(column_updates).select(*REPAIRED_SILVER.names)


def restore_bronze_rows(repaired_df: DataFrame) -> DataFrame:
    """Reconstruct the original bronze rows from silver rows or the output of ``repair_positions``."""
    original_coordinates = {
        name: F.expr(f"IF(repair IS NULL, {name}, reported_{name})")
        for name in ("latitude", "longitude")
    }
    return repaired_df.withColumns(original_coordinates).select(*BRONZE.names)
