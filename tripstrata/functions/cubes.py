"""A 3D grid over earth-centred (ECEF) coordinates that turns proximity joins into equi-joins."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# At this edge length, each axis has fewer than 2^17 cubes, so three indexes pack into one long.
MIN_CUBE_EDGE = 256.0
_AXIS_BITS = 17


def cube_key(i: str, j: str, k: str, level: str = "0") -> str:
    """Build SQL that packs a cube's three indexes and grid level, each a SQL expression, into one long key."""
    key = f"CAST({level} AS BIGINT)"
    for index in (i, j, k):
        key = f"({key} * {1 << _AXIS_BITS} + {index} + {1 << (_AXIS_BITS - 1)})"
    return key


def containing_cube_key(edge: float, level: int = 0) -> Column:
    """Return the key of the cube containing the row's ``x``, ``y`` and ``z``."""
    return F.expr(
        cube_key(*(f"floor({axis} / {edge!r}D)" for axis in "xyz"), str(level))
    )


def cube_indexes_in_range(axis: str, radius: str, edge: str) -> Column:
    """Return the cube indexes along one axis that are within ``radius`` of the row's coordinate."""
    return F.expr(
        f"sequence(floor(({axis} - {radius}) / {edge}), floor(({axis} + {radius}) / {edge}))"
    )


def squared_chord(left_prefix: str, right_prefix: str) -> Column:
    """Return the squared Euclidean distance between two points, given their column prefixes."""
    deltas = (f"({left_prefix}{axis} - {right_prefix}{axis})" for axis in "xyz")
    return F.expr(" + ".join(f"{delta} * {delta}" for delta in deltas))
