"""Copies of the serving table indexed by location or vehicle, and readers that use the index to prune blocks.

An indexed table is plain Parquet with one partition per block, so other jobs and tools can read it directly.
The index has one row per block and is stored in a directory that table readers ignore. Overwriting the table
deletes the index, and the new index is written last; without one, reads fall back to a full scan.

New points are appended as new blocks, so existing data files are never rewritten. Their bounds overlap
those of earlier blocks, so reads scan a few extra blocks until the table is reindexed.
"""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstrata import schemas
from tripstrata.functions.geodesy import Area, approx_degrees_to_box
from tripstrata.functions.times import midnight
from tripstrata.operators import blocks as packing
from tripstrata.operators.blocks import BLOCK_COLUMN, UNASSIGNED_BLOCK
from tripstrata.operators.slicing import MAX_SLICES
from tripstrata.sources.files import Location
from tripstrata.sources.tables import (
    Table,
    rebalance_by,
    has_data,
    overwrite_layer,
    read_for_rebuild,
    read_layer,
    read_partitions,
    require_partitioning,
)
from tripstrata.sources.workspace import checkpoint_df

log = logging.getLogger(__name__)

DEFAULT_BLOCKS = 64


@dataclass(frozen=True)
class BlockRead:
    """The result of a read: the matching ``rows`` and the ``share`` of the table's rows in the scanned blocks."""

    rows: DataFrame
    share: float


@dataclass(frozen=True)
class _BlockLayout:
    """A layout's block assignment (``pack``), file sort columns (``order``) and index statistics (``bounds``)."""

    pack: Callable[[DataFrame, int], DataFrame]
    order: Sequence[str]
    bounds: Callable[[DataFrame], DataFrame]

    def arranged(self, packed_df: DataFrame) -> DataFrame:
        """Rebalance large blocks across write tasks, and sort rows to enable data skipping within files."""
        return rebalance_by(packed_df, [BLOCK_COLUMN]).sortWithinPartitions(
            BLOCK_COLUMN, *self.order
        )


_PLACE_LAYOUT = _BlockLayout(packing.pack_by_place, ["latitude"], packing.place_bounds)
_VEHICLE_LAYOUT = _BlockLayout(
    packing.pack_by_vehicle, ["vehicle_id", "event_time", "id"], packing.vehicle_bounds
)


def _get_index_table(table: Table) -> Table:
    return Table(f"{table.path.rstrip('/')}/_index/blocks")


def read_blocks(spark: SparkSession, table: Table) -> DataFrame:
    """Read all rows of a block-partitioned table, including ``block_no``."""
    return read_layer(spark, table, schemas.BLOCK_INDEXED_SERVING)


def read_index(spark: SparkSession, table: Table) -> DataFrame | None:
    """Return each block's bounds and row count, or ``None`` if the table has no index."""
    has_index = not Location(spark, table.path).is_file() and has_data(
        spark, _get_index_table(table)
    )
    return read_layer(spark, _get_index_table(table)) if has_index else None


def refresh_index(
    spark: SparkSession, table: Table, unchanged_counts: Mapping[str, int] | None = None
) -> None:
    """Update a table's index, if it has one, to match the current contents of its blocks.

    ``unchanged_counts`` maps the directory names of partitions the caller did not modify to their row counts.
    These are skipped unless the indexed count differs, as happens when a run fails before refreshing the index.
    """
    index_df = read_index(spark, table)
    if index_df is None:
        return
    compute_bounds = (
        packing.place_bounds if "south" in index_df.columns else packing.vehicle_bounds
    )
    index_rows = (
        index_df.select(BLOCK_COLUMN, "row_count").collect() if unchanged_counts else []
    )
    is_current = F.col(BLOCK_COLUMN).isin(
        [
            block
            for block, count in index_rows
            if unchanged_counts.get(f"{BLOCK_COLUMN}={block}") == count
        ]
    )
    changed_df = read_blocks(spark, table).filter(~is_current)
    overwrite_layer(
        checkpoint_df(index_df.filter(is_current).union(compute_bounds(changed_df))),
        _get_index_table(table),
    )


def _require_plain_parquet(table: Table) -> None:
    if table.is_transactional:
        raise ValueError(
            "Blocks are for plain Parquet; a transactional format keeps the bounds of its files itself."
        )


def _write_indexed_blocks(
    spark: SparkSession, source: Table, target: Table, layout: _BlockLayout, blocks: int
) -> None:
    _require_plain_parquet(target)
    packed_df = layout.pack(
        read_for_rebuild(spark, source, schemas.SERVING, target), blocks
    )
    overwrite_layer(layout.arranged(packed_df), target, [BLOCK_COLUMN])
    overwrite_layer(layout.bounds(read_blocks(spark, target)), _get_index_table(target))


def index_points_by_place(
    spark: SparkSession, source: Table, target: Table, blocks: int = DEFAULT_BLOCKS
) -> None:
    """Copy the serving table into spatial blocks with balanced row counts, and index their bounds.

    Radius and area searches on the copy scan only the blocks they intersect.
    """
    _write_indexed_blocks(spark, source, target, _PLACE_LAYOUT, blocks)


def index_points_by_vehicle(
    spark: SparkSession, source: Table, target: Table, blocks: int = DEFAULT_BLOCKS
) -> None:
    """Copy the serving table into balanced blocks clustered by vehicle and time, and index their bounds.

    Single-vehicle queries on the copy scan only the blocks that may contain that vehicle on the selected dates.
    """
    _write_indexed_blocks(spark, source, target, _VEHICLE_LAYOUT, blocks)


def _find_missing_points(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the serving table's points that are missing from the indexed copy.

    Ids increase with each export, so missing points are usually above the copy's max id. A count and checksum
    of the ids up to it verify this. On a mismatch, such as after an interrupted write, fall back to an anti join.
    """
    count_and_checksum = F.count("*"), F.bit_xor(F.xxhash64("id"))
    max_id, *expected = target_df.agg(F.max("id"), *count_and_checksum).first()
    if max_id is None:
        return source_df
    if (
        list(source_df.filter(F.col("id") <= max_id).agg(*count_and_checksum).first())
        == expected
    ):
        return source_df.filter(F.col("id") > max_id)
    if not target_df.select("id").join(source_df.select("id"), "id", "anti").isEmpty():
        raise ValueError(
            "The copy holds points that the serving table no longer has. Index that again instead."
        )
    return checkpoint_df(source_df.join(target_df.select("id"), "id", "anti"))


def _extend_index(
    spark: SparkSession, source: Table, target: Table, layout: _BlockLayout
) -> int:
    _require_plain_parquet(target)
    require_partitioning(spark, target, [BLOCK_COLUMN])
    source_df = read_for_rebuild(spark, source, schemas.SERVING, target)
    target_df = read_blocks(spark, target)
    index_df = read_index(spark, target)
    if index_df is not None and index_df.columns != layout.bounds(target_df).columns:
        raise ValueError(f"{target.path} is laid out for another kind of search.")
    if (
        index_df is None
        or (index_df.agg(F.sum("row_count")).first()[0] or 0) != target_df.count()
    ):
        log.info(
            "The index of %s does not list all its rows, and is made again", target.path
        )
        overwrite_layer(layout.bounds(target_df), _get_index_table(target))
        index_df = read_index(spark, target)
    missing_df = _find_missing_points(source_df, target_df)
    if not (added_count := missing_df.count()):
        return 0
    existing_index_df = index_df.filter(F.col(BLOCK_COLUMN) != UNASSIGNED_BLOCK)
    last_block, max_block_rows = existing_index_df.agg(
        F.coalesce(F.max(BLOCK_COLUMN), F.lit(0)), F.max("row_count")
    ).first()
    num_new_blocks = (
        math.ceil(added_count / max_block_rows) if max_block_rows else DEFAULT_BLOCKS
    )
    if last_block + num_new_blocks > MAX_SLICES:
        raise ValueError(
            f"{target.path} would have over {MAX_SLICES} blocks. Index the serving table again instead."
        )
    block_no = F.when(
        F.col(BLOCK_COLUMN) != UNASSIGNED_BLOCK, F.col(BLOCK_COLUMN) + last_block
    ).otherwise(UNASSIGNED_BLOCK)
    packed_df = layout.arranged(
        layout.pack(missing_df, num_new_blocks).withColumn(BLOCK_COLUMN, block_no)
    )
    packed_df.write.save(target.path, target.format, "append", [BLOCK_COLUMN])
    changed_df = read_blocks(spark, target).filter(
        (F.col(BLOCK_COLUMN) == UNASSIGNED_BLOCK) | (F.col(BLOCK_COLUMN) > last_block)
    )
    overwrite_layer(
        checkpoint_df(existing_index_df.union(layout.bounds(changed_df))),
        _get_index_table(target),
    )
    log.info(
        "Added %d points to %s, in the blocks after %d",
        added_count,
        target.path,
        last_block,
    )
    return added_count


def extend_place_index(spark: SparkSession, source: Table, target: Table) -> int:
    """Append new points from the serving table to a spatially indexed copy, and return the number added.

    The points go into new blocks, capped at roughly the size of the largest existing block, and become
    searchable once the index is written. The job is idempotent, and a rerun completes a failed run. Points
    are matched by ``id``, so updates to points already in the copy are not propagated.
    """
    return _extend_index(spark, source, target, _PLACE_LAYOUT)


def extend_vehicle_index(spark: SparkSession, source: Table, target: Table) -> int:
    """Append new points from the serving table to a vehicle-indexed copy, and return the number added.

    Works like ``extend_place_index``. Each append adds one or two blocks to the scan for a typical vehicle.
    """
    return _extend_index(spark, source, target, _VEHICLE_LAYOUT)


def _read_matching_blocks(
    spark: SparkSession,
    table: Table,
    bound_col: str,
    block_filter: Column,
    row_filter: Column,
) -> BlockRead:
    """Read the rows matching ``row_filter``, pruning blocks with ``block_filter`` if the index has ``bound_col``."""
    index_df = read_index(spark, table)
    if index_df is None or bound_col not in index_df.columns:
        return BlockRead(
            read_layer(spark, table, schemas.SERVING).filter(row_filter), 1.0
        )
    index_rows = index_df.select(
        BLOCK_COLUMN, "row_count", block_filter.alias("is_touched")
    ).collect()
    matched_blocks = {
        str(block[BLOCK_COLUMN]): block.row_count
        for block in index_rows
        if block.is_touched
    }
    scan_fraction = sum(matched_blocks.values()) / max(
        sum(block.row_count for block in index_rows), 1
    )
    log.info(
        "Opening %d of %d blocks, with %.1f%% of the rows",
        len(matched_blocks),
        len(index_rows),
        100 * scan_fraction,
    )
    return BlockRead(
        read_partitions(
            spark, table, schemas.SERVING, BLOCK_COLUMN, matched_blocks
        ).filter(row_filter),
        scan_fraction,
    )


def read_area(spark: SparkSession, table: Table, area: Area) -> BlockRead:
    """Read the points in an area, including those on its boundary."""
    return _read_matching_blocks(
        spark,
        table,
        "south",
        area.touches("south", "north", "west", "east"),
        area.holds(),
    )


def read_nearest_blocks(
    spark: SparkSession, table: Table, latitude: float, longitude: float, count: int
) -> BlockRead:
    """Read just enough of the blocks nearest to a location to contain ``count`` points in total."""
    distance = approx_degrees_to_box(
        latitude, longitude, "south", "north", "west", "east"
    )
    preceding_rows = F.sum("row_count").over(
        Window.orderBy(F.col(BLOCK_COLUMN) == UNASSIGNED_BLOCK, distance, BLOCK_COLUMN)
    ) - F.col("row_count")
    return _read_matching_blocks(
        spark,
        table,
        "south",
        (preceding_rows < count) & (F.col(BLOCK_COLUMN) != UNASSIGNED_BLOCK),
        F.lit(True),
    )


def read_vehicle(
    spark: SparkSession,
    table: Table,
    vehicle_id: str | None,
    date_from: date | None = None,
    date_to: date | None = None,
) -> BlockRead:
    """Read a vehicle's points in an inclusive UTC date range. ``None`` matches null ids or omits a date bound.

    Points with a null event time are returned only if both date bounds are omitted.
    """
    vehicle = F.lit(vehicle_id).cast("string")
    event_time = F.col("event_time")
    first_key = F.col("first_key")
    last_key = F.col("last_key")
    row_filter = F.col("vehicle_id").eqNullSafe(vehicle)
    # Unlike scalar comparisons, struct comparisons are null-safe, with null fields sorting first.
    block_filter = F.struct(vehicle).between(
        F.struct(first_key["vehicle_id"]), F.struct(last_key["vehicle_id"])
    )
    if date_from is not None:
        start = F.lit(midnight(date_from))
        row_filter = row_filter & (event_time >= start)
        block_filter = block_filter & (last_key >= F.struct(vehicle, start))
    if date_to is not None:
        end = F.lit(datetime.combine(date_to, time.max, UTC))
        row_filter = row_filter & (event_time <= end)
        block_filter = block_filter & (first_key <= F.struct(vehicle, end))
    return _read_matching_blocks(spark, table, "first_key", block_filter, row_filter)
