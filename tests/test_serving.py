import pytest

from tests.rows import NAN, at, collect_column, points, values
from tripstrata.operators import serving
from tripstrata.operators.dashboard import filter_speed
from tripstrata.schemas import POINT_COLUMNS
from tripstrata.sources.tables import Table


def test_ids_are_unique_and_nearly_dense_with_many_partitions(spark):
    result = serving.assign_point_ids(spark.range(20_000, numPartitions=500), start=7)
    ids = collect_column(result, "id")
    assert result.rdd.getNumPartitions() == 500
    assert len(set(ids)) == 20_000 and ids[0] == 7 and ids[-1] < 40_000


def test_geometry_is_recomputed_from_coordinates(spark):
    valid_geom = {"x": 106.6, "y": 21.0, "srid": 4326}
    invalid_geom = {"x": 21.0, "y": 106.6, "srid": 0}
    input_df = points(
        spark,
        {},
        {"geom": valid_geom},
        {"geom": invalid_geom},
        {"latitude": NAN},
        {"latitude": 91.0, "geom": invalid_geom},
    )
    assert values(
        serving.geometry_changes(input_df, serving.with_geometry(input_df))
    ) == [
        (1, valid_geom, True),
        (2, valid_geom, False),
        (3, valid_geom, True),
        (4, None, False),
        (5, None, True),
    ]
