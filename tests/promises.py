"""Invariant checks for results with multiple valid solutions: blocks, duties, simplified tracks and repositioning."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import timedelta
from itertools import combinations, groupby, pairwise

import numpy as np


def group_rows(
    rows: Iterable[dict], key: Callable[[dict], object]
) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def is_on_earth(row: dict) -> bool:
    latitude = row["latitude"]
    longitude = row["longitude"]
    return (
        None not in (latitude, longitude)
        and abs(latitude) <= 90
        and abs(longitude) <= 180
    )


def check_place_blocks(rows: list[dict], num_blocks: int) -> dict[int, tuple]:
    """Assert that spatial blocks are balanced and disjoint, and that any axis-aligned line crosses few of them.

    Return each block's bounding box as (south, north, west, east).
    """
    assert all((row["block_no"] > 0) == is_on_earth(row) for row in rows)
    assigned_rows = [row for row in rows if row["block_no"]]
    rows_by_block = group_rows(assigned_rows, lambda row: row["block_no"])
    bounds = {}
    assert sorted(rows_by_block) == list(
        range(1, min(num_blocks, len(assigned_rows)) + 1)
    )
    for block_no, block in rows_by_block.items():
        target_size = len(assigned_rows) / len(rows_by_block)
        assert abs(len(block) - target_size) <= max(target_size / 4, 1)
        axes = ([row[axis] for row in block] for axis in ("latitude", "longitude"))
        bounds[block_no] = tuple(agg(coords) for coords in axes for agg in (min, max))
    for a, b in combinations(bounds.values(), 2):
        assert a[1] <= b[0] or b[1] <= a[0] or a[3] <= b[2] or b[3] <= a[2]
    for low in (0, 2):
        crossings = (
            sum(b[low] <= a[low] < b[low + 1] for b in bounds.values())
            for a in bounds.values()
        )
        assert max(crossings, default=0) <= math.isqrt(num_blocks) + 1
    return bounds


def check_vehicle_blocks(rows: list[dict], num_blocks: int) -> None:
    """Assert that no block is oversized and each vehicle spans few blocks, with one contiguous time range in each."""
    target_size = math.ceil(len(rows) / num_blocks)
    for block_no, block in group_rows(rows, lambda row: row["block_no"]).items():
        assert 1 <= block_no <= num_blocks and len(block) <= 1.25 * target_size
    for vehicle_rows in group_rows(rows, lambda row: row["vehicle_id"]).values():
        vehicle_rows.sort(
            key=lambda row: (
                row["event_time"] is not None,
                row["event_time"],
                row["id"],
            )
        )
        block_sequence = [
            block_no for block_no, _ in groupby(row["block_no"] for row in vehicle_rows)
        ]
        assert (
            len(block_sequence)
            == len(set(block_sequence))
            <= 2 + 2 * len(vehicle_rows) / target_size
        )


def check_duties(
    trips: list[dict], duties: list[dict], max_wait_seconds: int = 1800
) -> None:
    """Assert that duties form a minimum path cover of the valid trips, using augmenting-path maximum matching."""
    valid_trips = {
        trip["row_no"]: trip
        for trip in trips
        if trip["pickup_datetime"]
        and min(trip["pulocationid"] or 0, trip["dolocationid"] or 0) > 0
        and 1 <= (trip["trip_time"] or 0) <= 86_400
    }
    trips_by_origin = group_rows(
        valid_trips.values(), lambda trip: trip["pulocationid"]
    )
    successors = {}
    for row_no, trip in valid_trips.items():
        end = trip["pickup_datetime"] + timedelta(seconds=trip["trip_time"])
        deadline = end + timedelta(seconds=max_wait_seconds)
        candidates = trips_by_origin[trip["dolocationid"]]
        successors[row_no] = [
            other["row_no"]
            for other in candidates
            if end <= other["pickup_datetime"] <= deadline
        ]
    predecessors = {}

    def augment(row_no: int, visited: set) -> bool:
        for successor in sorted(successors[row_no], key=predecessors.__contains__):
            if successor not in visited:
                visited.add(successor)
                if successor not in predecessors or augment(
                    predecessors[successor], visited
                ):
                    predecessors[successor] = row_no
                    return True
        return False

    min_duties = len(valid_trips) - sum(
        augment(row_no, set()) for row_no in valid_trips
    )
    chains = group_rows(
        sorted(duties, key=lambda row: row["trip_no"]), lambda row: row["duty_id"]
    )
    assert sorted(row["row_no"] for row in duties) == sorted(valid_trips)
    assert len(chains) == min_duties and all(
        row["duty_count"] == min_duties for row in duties
    )
    for duty_id, chain in chains.items():
        assert chain[0]["row_no"] == duty_id and [
            row["trip_no"] for row in chain
        ] == list(range(1, len(chain) + 1))
        assert all(
            later["row_no"] in successors[earlier["row_no"]]
            for earlier, later in pairwise(chain)
        )


def _max_deviation(line: list[complex]) -> float:
    """Return the maximum distance from a polyline's vertices to the segment joining its endpoints."""
    start, span = line[0], line[-1] - line[0]
    return max(
        abs(
            point
            - start
            - (span and span * min(max(((point - start) / span).real, 0), 1))
        )
        for point in line
    )


def check_tracks(
    points: list[dict], tracks: list[dict], epsilon: float = 0.005
) -> None:
    """Assert that every dropped point is within `epsilon` of its segment and no retained point is redundant."""
    valid_points = [
        row
        for row in points
        if row["vehicle_id"] is not None and row["event_time"] and is_on_earth(row)
    ]
    valid_points.sort(key=lambda row: (row["event_time"], row["id"]))
    points_by_vehicle_day = group_rows(
        valid_points, lambda row: (row["vehicle_id"], row["event_time"].date())
    )
    assert sorted(
        (track["vehicle_id"], track["event_date"]) for track in tracks
    ) == sorted(points_by_vehicle_day)
    for track in tracks:
        day_points = points_by_vehicle_day[track["vehicle_id"], track["event_date"]]
        line, kept_ids = [
            complex(row["longitude"], row["latitude"]) for row in day_points
        ], set(track["kept_ids"])
        kept_indices = [i for i, row in enumerate(day_points) if row["id"] in kept_ids]
        assert track["point_count"] == len(day_points) and (
            kept_indices[0],
            kept_indices[-1],
        ) == (0, len(day_points) - 1)
        assert (track["started_at"], track["ended_at"]) == (
            day_points[0]["event_time"],
            day_points[-1]["event_time"],
        )
        assert track["kept_ids"] == [day_points[i]["id"] for i in kept_indices]
        assert track["path"] == [[line[i].real, line[i].imag] for i in kept_indices]
        assert all(
            _max_deviation(line[i : j + 1]) <= epsilon + 1e-9
            for i, j in pairwise(kept_indices)
        )
        assert all(
            _max_deviation(line[i : j + 1]) > epsilon - 1e-9
            for i, j in zip(kept_indices, kept_indices[2:])
        )


def check_min_cost_flow(
    cost: np.ndarray,
    supply: np.ndarray,
    demand: np.ndarray,
    flow: np.ndarray,
    slack: float,
) -> None:
    """Assert that the flow satisfies supply and demand and its residual graph has no negative cycle, up to `slack`."""
    assert (
        (flow >= 0).all()
        and (flow.sum(axis=1) == supply).all()
        and (flow.sum(axis=0) == demand).all()
    )
    n_sources = len(supply)
    dist = np.full((n_sources + len(demand),) * 2, np.inf)
    dist[:n_sources, n_sources:], dist[n_sources:, :n_sources] = (
        cost + slack,
        np.where(flow > 0, -cost, np.inf).T,
    )
    for k in range(len(dist)):
        dist = np.minimum(dist, dist[:, k, None] + dist[k])
        assert dist.diagonal().min() >= 0
