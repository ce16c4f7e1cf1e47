"""Count the other vehicles that reported near each point in space and time.

Points are partitioned into space-time blocks, and each report is replicated to every block within
range. Coarse blocks keep replication low. Blocks too large for one task are subdivided into fine
blocks, and any that remain skewed are sharded. Each task then counts neighbours in its blocks
without enumerating all pairs, which would be quadratic in dense areas.
"""

import math
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions import cubes, geodesy
from tripstrata.functions.times import SECOND, period_number
from tripstrata.operators.joins import join_lookup
from tripstrata.operators.layers import filter_valid_events
from tripstrata.operators.slicing import max_rows_per_slice
from tripstrata.sources.workspace import checkpoint_df

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to this radius, the corresponding chord length varies by less than a millimetre between locations.
MAX_METRES = 40_000.0

_BLOCK_KEYS = ["cube", "period"]
_REPORT_COLUMNS = [*_BLOCK_KEYS, "x", "y", "z", "offset", "vehicle_id"]

# A fine block's side is twice the search radius; a coarse block's side is 2^3 times that.
_SUBDIVISION_BITS = 3
_REPORTS_PER_PROBE = 8
_SAMPLES_PER_SKEWED_BLOCK = 64
_LEAF_PAIRS = 1 << 14


class _TileCounter:
    """Counts nearby reports from other vehicles, and those distinct vehicles, for each probe in a tile.

    A row is a probe (query point) if it has an id, and represents ``weight`` reports. Probes are split
    recursively, as in a k-d tree. Reports in range of a node's whole bounding box are counted in bulk,
    those out of range are pruned, and only the remaining candidates are passed down for pairwise comparison.
    """

    def __init__(self, tile: pa.Table, chord: float, window: int, span: int):
        tile = tile.sort_by([(name, "ascending") for name in (*_BLOCK_KEYS, "offset")])
        cube, period, offset = (
            tile[name].to_numpy() for name in (*_BLOCK_KEYS, "offset")
        )
        # Offset each block along the time axis so rows from different blocks never match.
        block = np.cumsum(np.r_[False, (np.diff(cube) != 0) | (np.diff(period) != 0)])
        self.time = block * (span + 4 * window + 1) + offset
        self.place = np.stack([*(tile[axis].to_numpy() for axis in "xyz"), self.time])
        self.vehicle = pc.dictionary_encode(
            tile["vehicle_id"].combine_chunks()
        ).indices.to_numpy()
        self.ids = tile["id"]
        self.fleet = tile["fleet"]
        self.weight = tile["weight"].to_numpy()
        self.chord, self.window = chord, window
        # Per-vehicle count of the reports in range of every probe in the current node.
        self.counted = np.zeros(self.vehicle.max() + 1, np.int64)
        self.near_points, self.near_vehicles = np.zeros((2, len(tile)), np.int64)

    def counts(self) -> pa.Table:
        probes = np.flatnonzero(self.ids.is_valid().to_numpy(zero_copy_only=False))
        reports = np.flatnonzero(self.weight)
        # A vehicle's own reports never count, so skip self-comparisons for vehicles that dominate the tile.
        is_hot = (np.bincount(self.vehicle) > len(self.vehicle) / 4)[self.vehicle]
        for hot_vehicle in np.unique(self.vehicle[probes[is_hot[probes]]]):
            self._visit(
                probes[self.vehicle[probes] == hot_vehicle],
                reports[self.vehicle[reports] != hot_vehicle],
                0,
                0,
            )
        if not is_hot[probes].all():
            self._visit(probes[~is_hot[probes]], reports, 0, 0)
        count_columns = {
            "near_points": self.near_points[probes],
            "near_vehicles": self.near_vehicles[probes],
        }
        return pa.table(
            {
                "id": self.ids.take(probes),
                "fleet": self.fleet.take(probes),
                **count_columns,
            }
        )

    def _is_near(self, deltas: np.ndarray) -> np.ndarray:
        return ((deltas[:3] ** 2).sum(axis=0) <= self.chord**2) & (
            deltas[3] <= self.window
        )

    def _visit(
        self, probes: np.ndarray, reports: np.ndarray, points: int, vehicles: int
    ) -> None:
        probe_coords = self.place.take(probes, axis=1)
        report_coords = self.place.take(reports, axis=1)
        low = probe_coords.min(axis=1, keepdims=True)
        high = probe_coords.max(axis=1, keepdims=True)
        near_all = self._is_near(np.maximum(report_coords - low, high - report_coords))
        near_any = self._is_near(np.abs(report_coords.clip(low, high) - report_coords))
        matched = reports[near_all]
        candidates = reports[near_any & ~near_all]
        points += self.weight[matched].sum()
        vehicles += np.count_nonzero(
            self.counted[np.unique(self.vehicle[matched])] == 0
        )
        np.add.at(self.counted, self.vehicle[matched], self.weight[matched])

        times = self.time[candidates]
        starts = np.searchsorted(times, self.time[probes] - self.window)
        sizes = (
            np.searchsorted(times, self.time[probes] + self.window, "right") - starts
        )
        if sizes.sum() > _LEAF_PAIRS and len(probes) > 1:
            is_low = self._halve(probe_coords, (high - low).ravel())
            for half in (probes[is_low], probes[~is_low]):
                self._visit(half, candidates, points, vehicles)
        else:
            own_counts = self.counted[self.vehicle[probes]]
            self.near_points[probes], self.near_vehicles[probes] = (
                points - own_counts,
                vehicles - (own_counts > 0),
            )
            self._compare(probes, candidates, starts, sizes)
        np.subtract.at(self.counted, self.vehicle[matched], self.weight[matched])

    def _halve(self, places: np.ndarray, extents: np.ndarray) -> np.ndarray:
        """Return the lower-half mask of a median split. Prefer spatial axes, as reports are searched by time."""
        spread = extents / (np.array([self.chord] * 3 + [self.window]) + 1e-9)
        values = places[np.argmax(spread[:3] if spread[:3].max() > 1 else spread)]
        is_low = values <= np.median(values)
        return values < values.max() if is_low.all() else is_low

    def _compare(
        self,
        probes: np.ndarray,
        reports: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        """Add each probe's matches within its slice of ``reports``, given by ``starts`` and ``sizes``."""
        probe_positions = np.repeat(np.arange(len(probes)), sizes)
        probe_rows, report_rows = (
            probes[probe_positions],
            reports[
                np.arange(len(probe_positions))
                + (starts + sizes - np.cumsum(sizes))[probe_positions]
            ],
        )
        squared_distances = sum(
            (axis[probe_rows] - axis[report_rows]) ** 2 for axis in self.place[:3]
        )
        matches = np.flatnonzero(
            (squared_distances <= self.chord**2)
            & (self.vehicle[probe_rows] != self.vehicle[report_rows])
        )
        probe_positions, report_rows = probe_positions[matches], report_rows[matches]
        self.near_points[probes] += np.bincount(
            probe_positions, self.weight[report_rows], len(probes)
        ).astype(np.int64)
        other_vehicles = self.vehicle[report_rows]
        num_vehicles = len(self.counted)
        pair_keys = np.sort(
            (probe_positions * num_vehicles + other_vehicles)[
                self.counted[other_vehicles] == 0
            ]
        )
        distinct_keys = pair_keys[np.diff(pair_keys, prepend=-1) != 0]
        self.near_vehicles[probes] += np.bincount(
            distinct_keys // num_vehicles, minlength=len(probes)
        )


@dataclass(frozen=True)
class _SpaceTimeGrid:
    """A space-time grid sized for a search range: a chord in metres and a window in microseconds."""

    chord: float
    window: int

    def sides(self, level: int) -> tuple[float, int]:
        """Return a block's edge length and time span. Level 1 blocks divide evenly into level 0 blocks."""
        scale = 1 << (_SUBDIVISION_BITS * level)
        return (
            max(2 * self.chord, cubes.MIN_CUBE_EDGE) * scale,
            max(2 * self.window, SECOND) * scale,
        )

    def file(self, rows: DataFrame, level: int) -> DataFrame:
        """Replicate each report to every block within range. Only the copy in its own block keeps the id.

        Rows from a coarse block are assigned only to the fine blocks inside it.
        """
        edge, span = self.sides(level)
        micros = F.col("micros")
        for axis, index in zip("xyz", "ijk"):
            cube_indexes = cubes.cube_indexes_in_range(
                axis, f"{self.chord + 0.01!r}D", f"{edge!r}D"
            )
            rows = rows.withColumn(index, F.explode(cube_indexes))
        periods = F.sequence(
            period_number(micros - self.window, span),
            period_number(micros + self.window, span),
        )
        rows = rows.withColumn("t", F.explode(periods))
        if level == 0:
            i, j, k, t = (
                f"shiftright({index}, {_SUBDIVISION_BITS})" for index in "ijkt"
            )
            rows = rows.filter(
                f"cube = {cubes.cube_key(i, j, k, '1')} AND period = {t}"
            )
        is_own_block = (F.col("cube") == cubes.containing_cube_key(edge, level)) & (
            F.col("t") == period_number(micros, span)
        )
        return rows.withColumns(
            {
                "cube": F.expr(cubes.cube_key("i", "j", "k", str(level))),
                "period": F.col("t"),
                "offset": micros - F.col("t") * span,
            }
        ).select(
            *_REPORT_COLUMNS, "micros", F.when(is_own_block, F.col("id")).alias("id")
        )


def _split_skewed_blocks(
    block_rows: DataFrame, size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return tiles for blocks that fit one task, and the skewed blocks' rows with ``probe_shares`` (or None)."""
    samples = min(size, _SAMPLES_PER_SKEWED_BLOCK)
    skewed_blocks = checkpoint_df(
        block_rows.sample(samples / size, seed=1)
        .groupBy(*_BLOCK_KEYS)
        .agg(F.expr(f"int(ceil(count(*) / {samples})) AS probe_shares"))
        .filter("probe_shares > 1")
    )
    num_skewed = skewed_blocks.count()
    unskewed_rows = (
        join_lookup(block_rows, skewed_blocks, _BLOCK_KEYS, "anti", num_skewed)
        if num_skewed
        else block_rows
    )
    tiles = unskewed_rows.selectExpr(
        *_REPORT_COLUMNS,
        "id",
        "1L AS weight",
        "0 AS probe_share",
        "0 AS report_share",
        "0 AS fleet",
    )
    return tiles, (
        checkpoint_df(
            join_lookup(block_rows, skewed_blocks, _BLOCK_KEYS, "inner", num_skewed)
        )
        if num_skewed
        else None
    )


def _tile_crowds(busy: DataFrame, size: int) -> DataFrame:
    """Split skewed blocks into tiles, one for each pair of probe shard and report shard.

    Duplicate reports are merged into a weighted row, and reports are sharded by vehicle so that
    distinct counts are additive across tiles. A hot vehicle with too many reports for one shard gets
    a ``fleet`` number, starting at 1 within its block, and several dedicated shards.
    """
    rows_per_shard = size * _REPORTS_PER_PROBE
    reports = busy.groupBy(*_REPORT_COLUMNS, "probe_shares").agg(
        F.count("*").alias("weight")
    )
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("vehicle_id")
    hot_counts = (
        reports.groupBy(*_BLOCK_KEYS, "vehicle_id")
        .count()
        .filter(F.col("count") > rows_per_shard)
    )
    hot_vehicles = checkpoint_df(
        hot_counts.select(
            *_BLOCK_KEYS, "vehicle_id", F.row_number().over(block_window).alias("fleet")
        )
    )
    reports = join_lookup(
        reports,
        hot_vehicles,
        [*_BLOCK_KEYS, "vehicle_id"],
        "left",
        hot_vehicles.count(),
    ).fillna({"fleet": 0})
    num_report_shards = F.expr(
        f"int(ceil(count(*) / {rows_per_shard})) AS report_shares"
    )
    shard_counts = checkpoint_df(
        reports.groupBy(*_BLOCK_KEYS, "fleet").agg(num_report_shards)
    )
    lookup_rows = shard_counts.count()
    probe_tiles = join_lookup(
        busy.filter("id IS NOT NULL"), shard_counts, _BLOCK_KEYS, "inner", lookup_rows
    ).selectExpr(
        *_REPORT_COLUMNS,
        "id",
        "0L AS weight",
        "pmod(hash(id), probe_shares) AS probe_share",
        "explode(sequence(0, report_shares - 1)) AS report_share",
        "fleet",
    )
    report_tiles = join_lookup(
        reports, shard_counts, [*_BLOCK_KEYS, "fleet"], "inner", lookup_rows
    ).selectExpr(
        *_REPORT_COLUMNS,
        "bigint(NULL) AS id",
        "weight",
        "explode(sequence(0, probe_shares - 1)) AS probe_share",
        "pmod(IF(fleet = 0, hash(vehicle_id), hash(x, y, z, offset)), report_shares) AS report_share",
        "fleet",
    )
    return probe_tiles.union(report_tiles)


def count_nearby_vehicles(
    points: DataFrame, metres: float = 500.0, seconds: int = 300
) -> DataFrame:
    """For each valid point, count the other vehicles and their points within ``metres`` and ``seconds``."""
    if not (0 <= metres <= MAX_METRES and seconds >= 0):
        raise ValueError(
            f"The limits must not be negative, nor the distance over {MAX_METRES} m."
        )
    chord = 2 * geodesy.MEAN_RADIUS * math.sin(metres / (2 * geodesy.MEAN_RADIUS))
    window = seconds * SECOND
    grid = _SpaceTimeGrid(chord, window)
    num_points = points.count()
    size = max_rows_per_slice(points.sparkSession, num_points)

    valid_points = filter_valid_events(points).withColumns(
        {"micros": F.unix_micros("event_time"), **geodesy.cartesian()}
    )
    tiles, skewed_rows = _split_skewed_blocks(grid.file(valid_points, level=1), size)
    if skewed_rows is not None:
        fine_tiles, skewed_rows = _split_skewed_blocks(
            grid.file(skewed_rows, level=0), size
        )
        tiles = tiles.union(fine_tiles)
    if skewed_rows is not None:
        tiles = tiles.union(_tile_crowds(skewed_rows, size))

    # Most blocks are tiny, so hash them into buckets. Cost grows faster than row count in dense blocks,
    # so set the partition count explicitly rather than letting Spark derive it from data size.
    num_buckets = 1 + 4 * num_points // size
    tile_keys = ["bundle", "probe_share", "report_share", "fleet"]
    _, span = grid.sides(level=1)
    counts = (
        tiles.withColumn("bundle", F.pmod(F.xxhash64(*_BLOCK_KEYS), F.lit(num_buckets)))
        .repartition(1 + num_buckets // 4, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda rows: _TileCounter(rows, chord, window, span).counts(),
            "id long, fleet int, near_points long, near_vehicles long",
        )
    )
    if skewed_rows is None:
        return counts.drop("fleet")
    # Count a hot vehicle once, even if a probe matched it in several shards.
    by_fleet = counts.groupBy("id", "fleet").agg(
        F.sum("near_points").alias("near_points"),
        F.expr(
            "IF(fleet = 0, sum(near_vehicles), max(near_vehicles)) AS near_vehicles"
        ),
    )
    return by_fleet.groupBy("id").agg(
        *(F.sum(name).alias(name) for name in ("near_points", "near_vehicles"))
    )
