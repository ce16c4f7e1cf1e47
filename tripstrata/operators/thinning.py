"""Polyline simplification of daily vehicle tracks.

Each iteration tests every other retained point in one vectorized pass. A point is dropped if all points
between its retained neighbours are within tolerance of the segment joining them. Iteration stops when
no single point can be dropped.

Long tracks are first simplified in parallel slices. Of the points a slice drops, it outputs only the
convex hull vertices, since the farthest point from any segment is always one of these. The task that
then simplifies across slice boundaries holds little more than the final polyline.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.times import event_date
from tripstrata.operators.layers import filter_valid_events
from tripstrata.operators.slicing import Slicing, max_rows_per_slice
from tripstrata.settings import get_parallelism
from tripstrata.sources.workspace import checkpoint_df

# Pickle this module's functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_ERROR_DEGREES = 0.005

_TRACK_KEYS = ("vehicle_id", "event_date")
_MAX_SLICE_ROWS = 250_000


def _point_segment_distances(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the distance from each point to its segment, with coordinates given as complex numbers."""
    offsets, segments = points - starts, ends - starts
    projections = (offsets * segments.conj()).real / np.maximum(
        np.abs(segments) ** 2, sys.float_info.min
    )
    return np.abs(offsets - np.clip(projections, 0, 1) * segments)


def simplify_polylines(
    points: np.ndarray, is_kept: np.ndarray, is_endpoint: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the points to retain in concatenated polylines. Endpoints are never dropped."""
    is_kept, is_pending, parity = is_kept.copy(), is_kept & ~is_endpoint, 0
    while is_pending.any():
        kept_idx = np.flatnonzero(is_kept)
        parity = 1 - parity
        candidates = parity + 2 * np.flatnonzero(is_pending[kept_idx[parity::2]])
        prev_idx = kept_idx[candidates - 1]
        next_idx = kept_idx[candidates + 1]
        span_sizes = next_idx - prev_idx
        span_offsets = np.cumsum(span_sizes) - span_sizes
        span_ids = np.repeat(np.arange(len(candidates)), span_sizes)
        point_idx = (prev_idx - span_offsets)[span_ids] + np.arange(len(span_ids))
        distances = _point_segment_distances(
            points[point_idx], points[prev_idx][span_ids], points[next_idx][span_ids]
        )
        can_drop = np.maximum.reduceat(distances, span_offsets) <= tolerance
        is_pending[kept_idx[candidates]], is_kept[kept_idx[candidates[can_drop]]] = (
            False,
            False,
        )
        neighbours = np.r_[prev_idx[can_drop], next_idx[can_drop]]
        is_pending[neighbours] = ~is_endpoint[neighbours]
    return is_kept


def _convex_hull_indices(points: np.ndarray) -> np.ndarray:
    """Return the indices of the convex hull vertices, using Andrew's monotone chain algorithm."""
    unique_points, original_idx = np.unique(points, return_index=True)
    sorted_points = list(enumerate(unique_points.tolist()))
    hull_idx = []
    for sweep in (sorted_points, sorted_points[::-1]):
        chain = []
        for index, point in sweep:
            while (
                len(chain) > 1
                and (
                    (chain[-1][1] - chain[-2][1]).conjugate() * (point - chain[-2][1])
                ).imag
                <= 0
            ):
                chain.pop()
            chain.append((index, point))
        hull_idx += [index for index, _ in chain]
    return original_idx[hull_idx]


def _simplify_lines(
    df: DataFrame, line_keys: Sequence[str], num_batches: int, tolerance: float
) -> DataFrame:
    """Update ``is_kept`` for each polyline and remove dropped rows, except hull vertices where ``is_sliced``."""

    def simplify_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by([(name, "ascending") for name in (*line_keys, "place")])
        is_start = np.r_[
            True,
            np.logical_or.reduce(
                [pc.not_equal(batch[name][1:], batch[name][:-1]) for name in line_keys]
            ),
        ]
        points = batch["longitude"].to_numpy() + 1j * batch["latitude"].to_numpy()
        is_kept = simplify_polylines(
            points,
            batch["is_kept"].to_numpy(),
            is_start | np.roll(is_start, -1),
            tolerance,
        )
        kept_idx = np.flatnonzero(is_kept)
        output_mask = is_kept.copy()
        for gap in np.flatnonzero(
            (np.diff(kept_idx) > 1) & batch["is_sliced"].to_numpy()[kept_idx[1:]]
        ):
            gap_start = kept_idx[gap] + 1
            output_mask[
                gap_start + _convex_hull_indices(points[gap_start : kept_idx[gap + 1]])
            ] = True
        return (
            batch.drop_columns("is_kept")
            .append_column("is_kept", [is_kept])
            .filter(output_mask)
        )

    batched = df.withColumn("batch", F.pmod(F.xxhash64(*line_keys), F.lit(num_batches)))
    return (
        batched.groupBy("batch")
        .applyInArrow(simplify_batch, batched.schema)
        .drop("batch")
    )


def simplify_tracks(
    points: DataFrame, error_degrees: float = DEFAULT_ERROR_DEGREES
) -> DataFrame:
    """Return ``point_count``, start and end time, ``kept_ids`` and simplified ``path`` per vehicle and UTC date.

    A track consists of the valid rows ordered by time, then id. Every dropped row lies within ``error_degrees``
    of the segment between its retained neighbours, in planar coordinates, and no further row can be dropped.
    """
    if not error_degrees >= 0:
        raise ValueError("The allowed error cannot be negative.")
    total_rows, one = points.count(), F.lit(1)
    slice_size = min(
        max(max_rows_per_slice(points.sparkSession, total_rows), 3), _MAX_SLICE_ROWS
    )
    num_batches = max(total_rows // slice_size, get_parallelism(points.sparkSession))
    fixes = filter_valid_events(points).select(
        "vehicle_id", "id", "event_time", "longitude", "latitude"
    )
    fixes = fixes.withColumns(
        {"event_date": event_date(), "event_time": F.unix_micros("event_time")}
    )
    slicing = Slicing.plan(fixes, _TRACK_KEYS, ["event_time", "id"], total_rows)
    numbered = slicing.with_totals(
        fixes, up_to={"place": one}, overall={"point_count": one}
    ).withColumns(
        {
            "slice": F.expr(f"(place - 1) DIV {slice_size}"),
            "is_sliced": F.col("point_count") > slice_size,
            "is_kept": F.lit(True),
        }
    )
    slices = checkpoint_df(
        _simplify_lines(numbered, [*_TRACK_KEYS, "slice"], num_batches, error_degrees)
    )
    merged = _simplify_lines(
        slices.filter("is_sliced").withColumn("is_sliced", F.lit(False)),
        _TRACK_KEYS,
        num_batches,
        error_degrees,
    )
    vertex = F.struct("place", "id", F.array("longitude", "latitude").alias("position"))
    tracks = (
        slices.filter("NOT is_sliced")
        .union(merged)
        .groupBy(*_TRACK_KEYS, "point_count")
    )
    return tracks.agg(
        F.timestamp_micros(F.min("event_time")).alias("started_at"),
        F.timestamp_micros(F.max("event_time")).alias("ended_at"),
        F.sort_array(F.collect_list(vertex)).alias("line"),
    ).selectExpr("* EXCEPT (line)", "line.id AS kept_ids", "line.position AS path")
