"""Range-partition points into evenly sized blocks, clustered by location or by vehicle and time.

Block boundaries come from a sample of about a thousand rows per block, so block sizes vary by about
3%; a table smaller than the sample size is split exactly. Each row is then assigned to a block by
binary search, without a shuffle. Every sort key ends with the unique ``id``, so a boundary can fall
anywhere, even within a hot key such as a repeated position or a single fleet's id.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.validity import passes
from tripstrata.operators.joins import join_lookup
from tripstrata.operators.ordering import number_rows
from tripstrata.operators.slicing import MAX_SLICES
from tripstrata.sources.workspace import checkpoint_df

BLOCK_COLUMN = "block_no"
# Block number for rows with missing or invalid coordinates.
UNASSIGNED_BLOCK = 0

_SAMPLES_PER_BLOCK = 1024
_SAMPLING_RANGE = 1 << 48


def _ranked_sample(
    df: DataFrame, sort_cols: Sequence[str], blocks: int
) -> tuple[DataFrame, int, str]:
    """Return a sample with ``row_rank``, the number of blocks it fills, and SQL mapping rank to 0-based block."""
    if not 1 <= blocks <= MAX_SLICES:
        raise ValueError(f"A table has 1 to {MAX_SLICES} blocks.")
    threshold = min(
        _SAMPLING_RANGE,
        _SAMPLING_RANGE * _SAMPLES_PER_BLOCK * blocks // max(df.count(), 1),
    )
    # A sort reads its input twice, so checkpoint the sample to avoid rescanning the source table.
    sample = checkpoint_df(
        df.filter(F.pmod(F.xxhash64("id"), F.lit(_SAMPLING_RANGE)) < threshold).select(
            *sort_cols
        )
    )
    sample_size = max(sample.count(), 1)
    block_count = min(blocks, sample_size)
    return (
        number_rows(sample, sort_cols),
        block_count,
        f"((row_rank - 1) * {block_count} DIV {sample_size})",
    )


def _with_range_index(
    df: DataFrame,
    name: str,
    sort_cols: Sequence[str],
    bounds: DataFrame,
    max_bounds: int,
) -> DataFrame:
    """Add a column counting the boundaries (``cut`` values, up to ``max_bounds``) at or before each row's sort key."""
    sorted_bounds = checkpoint_df(
        bounds.agg(F.sort_array(F.collect_list("cut")))
    ).scalar()
    index = F.col(name)
    df = df.withColumn(name, F.lit(0))
    for step in (1 << bit for bit in reversed(range(max_bounds.bit_length()))):
        should_advance = F.get(sorted_bounds, index + step - 1) <= F.struct(*sort_cols)
        df = df.withColumn(name, F.when(should_advance, index + step).otherwise(index))
    return df


def _range_boundaries(
    sample: DataFrame, range_index: Column, sort_cols: Sequence[str]
) -> DataFrame:
    """Return the lower bound of every range except range 0, as ``cut``."""
    return (
        sample.filter(range_index > 0)
        .groupBy(range_index)
        .agg(F.min(F.struct(*sort_cols)).alias("cut"))
    )


def pack_by_place(points: DataFrame, blocks: int) -> DataFrame:
    """Add a 1-based ``block_no`` using sort-tile packing (Leutenegger et al., 1997).

    Points are split by longitude into about sqrt(``blocks``) slabs, and each slab is split by latitude.
    Blocks therefore do not overlap, and a parallel or meridian crosses only about that many of them.
    With fewer points than blocks, each point gets its own block. Points without valid coordinates
    get ``UNASSIGNED_BLOCK``.
    """
    slab_order = ["longitude", "latitude", "id"]
    tile_order = ["slab", "latitude", "longitude", "id"]
    has_position = passes("latitude", "longitude")
    sample, blocks, block_sql = _ranked_sample(
        points.filter(has_position), slab_order, blocks
    )
    slab_count = math.isqrt(blocks - 1) + 1
    sample = sample.withColumn(
        "slab", F.expr(f"int({block_sql} * {slab_count} DIV {blocks})")
    )
    with_slab = _with_range_index(
        points,
        "slab",
        slab_order,
        _range_boundaries(sample, F.col("slab"), slab_order),
        slab_count,
    )

    # Re-rank each slab from south to north, preserving its rank range and therefore its block numbers.
    slab_window = Window.partitionBy("slab")
    slab_rank = F.row_number().over(slab_window.orderBy(*tile_order))
    tiles = sample.withColumns(
        {
            "place": slab_rank,
            "row_rank": F.min("row_rank").over(slab_window) + slab_rank - 1,
        }
    )
    # Nulls sort first, so a slab's first block extends beyond its southernmost sampled point.
    tiles = tiles.withColumn("latitude", F.when(F.col("place") > 1, F.col("latitude")))
    tiled = _with_range_index(
        with_slab,
        BLOCK_COLUMN,
        tile_order,
        _range_boundaries(tiles, F.expr(block_sql), tile_order),
        blocks,
    )
    return tiled.withColumn(
        BLOCK_COLUMN,
        F.when(has_position, F.col(BLOCK_COLUMN) + 1).otherwise(UNASSIGNED_BLOCK),
    ).drop("slab")


def pack_by_vehicle(points: DataFrame, blocks: int) -> DataFrame:
    """Add a 1-based ``block_no`` by splitting rows into equal ranges of vehicle, time and id, nulls first.

    A typical vehicle spans one or two blocks, while a fleet's id spans many, one per time range.
    """
    sort_cols = ["vehicle_id", "event_time", "id"]
    sample, blocks, block_sql = _ranked_sample(points, sort_cols, blocks)
    indexed = _with_range_index(
        points,
        BLOCK_COLUMN,
        sort_cols,
        _range_boundaries(sample, F.expr(block_sql), sort_cols),
        blocks,
    )
    return indexed.withColumn(BLOCK_COLUMN, F.col(BLOCK_COLUMN) + 1)


def place_bounds(packed: DataFrame) -> DataFrame:
    """Return each block's ``row_count`` and bounding box. The bounds are null for ``UNASSIGNED_BLOCK``."""
    latitude, longitude = (
        F.when(F.col(BLOCK_COLUMN) != UNASSIGNED_BLOCK, F.col(name))
        for name in ("latitude", "longitude")
    )
    return packed.groupBy(BLOCK_COLUMN).agg(
        F.count("*").alias("row_count"),
        F.min(latitude).alias("south"),
        F.max(latitude).alias("north"),
        F.min(longitude).alias("west"),
        F.max(longitude).alias("east"),
    )


def vehicle_bounds(packed: DataFrame) -> DataFrame:
    """Return each block's ``row_count`` and its minimum and maximum (vehicle, time) keys."""
    key = F.struct("vehicle_id", "event_time")
    return packed.groupBy(BLOCK_COLUMN).agg(
        F.count("*").alias("row_count"),
        F.min(key).alias("first_key"),
        F.max(key).alias("last_key"),
    )


def with_vehicle_block_stats(packed: DataFrame) -> DataFrame:
    """Add ``vehicle_rows``, ``vehicle_blocks`` and the vehicle's first and last event time in the row's block."""
    # Wrap the id in a struct to make the join key null-safe.
    keyed = packed.withColumn("vehicle", F.struct("vehicle_id"))
    vehicle_window = Window.partitionBy("vehicle")
    stats = keyed.groupBy("vehicle", BLOCK_COLUMN).agg(
        F.sum(F.count("*")).over(vehicle_window).alias("vehicle_rows"),
        F.count("*").over(vehicle_window).cast("int").alias("vehicle_blocks"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    stats = checkpoint_df(stats)
    return join_lookup(
        keyed, stats, ["vehicle", BLOCK_COLUMN], "inner", stats.count()
    ).drop("vehicle")
