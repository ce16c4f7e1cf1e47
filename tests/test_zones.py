import math
from datetime import date

import pytest

from tests.rows import NAN, at, events, make_df, points, collect_dicts, values
from tripstrata import schemas
from tripstrata.operators import estimates, zones


def trips(spark, *routes):
    columns = (*zones.ROUTE_KEYS, "trip_time", "base_passenger_fare")
    return events(spark, *(dict(zip(columns, route)) for route in routes))


def test_flow_matrix(spark, either_scale):
    silver_df = trips(
        spark,
        (1, 3, 10.0, 4.0),
        (1, 3, 30.0, -4.0),
        (1, 1, NAN, 0.0),
        (1, 1, 0.0, None),
        (1, -1),
        (None, 2),
    )
    assert values(zones.zone_flow_matrix(silver_df)) == [
        (1, 1, 2, 0.5, 1, None, None),
        (1, 3, 2, 0.5, 2, 20.0, 4.0),
    ]


def test_hourly_balance_counts_known_pickups_and_dropoffs_independently(spark):
    silver_df = trips(
        spark,
        (1, 2, 3599.9),
        (1, 2, 3600.0),
        (-1, 1, 7200.0),
        (2, None, 60.0),
        (2, 1, NAN),
    )
    assert values(zones.zone_hourly_balance(silver_df)) == [
        (1, at(), 2, 0, -2, -2),
        (1, at(hours=2), 0, 1, 1, -1),
        (2, at(), 2, 1, -1, -1),
        (2, at(hours=1), 0, 1, 1, 0),
    ]


def test_waiting_times_exclude_overlapping_trips_and_long_breaks(spark, either_scale):
    schedule = [
        (0, 1, 2),
        (700, 2, 2),
        (700, 2, 2),
        (1600, 3, 2),
        (9401, 2, 5),
        (10_001, None, 1),
    ]
    rows = (
        {
            "row_no": n,
            "hvfhs_license_num": "A",
            "pickup_datetime": at(time),
            "trip_time": 600,
        }
        | {"pulocationid": pickup, "dolocationid": dropoff}
        for n, (time, pickup, dropoff) in enumerate(schedule)
    )
    assert values(
        zones.zone_waiting_times(make_df(spark, schemas.TRIP_RECORD, rows))
    ) == [
        (2, 2, 0.5, 200.0),
        (5, 1, 0.0, 0.0),
    ]


def test_waiting_times_exclude_unknown_durations_and_shared_vehicle_ids(
    spark, either_scale
):
    single_vehicle_trips = [("A", 0, 600), ("A", 900, None), ("A", 3600, 600)]
    shared_id_trips = [
        ("B", 0, 600),
        ("B", 300, 600),
        ("B", 1000, 600),
        ("B", 1200, 600),
    ]
    rows = (
        {
            "row_no": n,
            "hvfhs_license_num": vehicle_id,
            "pickup_datetime": at(time),
            "trip_time": seconds,
            "dolocationid": 2,
        }
        for n, (vehicle_id, time, seconds) in enumerate(
            single_vehicle_trips + shared_id_trips
        )
    )
    assert values(
        zones.zone_waiting_times(make_df(spark, schemas.TRIP_RECORD, rows))
    ) == [(2, 1, 0.0, 300.0)]


def test_travel_times_use_indirect_route_when_faster(spark, either_scale):
    silver_df = trips(
        spark,
        (1, 2, 10.0),
        (1, 2, 20.0),
        (2, 3, 5.0),
        (1, 3, 99.0),
        (3, 4, 1.0),
        (4, 4, 1.0),
        (4, 1, NAN),
    )
    assert values(zones.zone_travel_times(silver_df)) == [
        (1, 2, 15.0, 15.0),
        (1, 3, 20.0, 99.0),
        (1, 4, 21.0, None),
        (2, 3, 5.0, 5.0),
        (2, 4, 6.0, None),
        (3, 4, 1.0, 1.0),
    ]


def test_flow_rank_handles_dangling_node(spark):
    assert values(zones.zone_flow_rank(trips(spark, (1, 2), (1, 2), (1, -1)))) == [
        (1, pytest.approx(1 / 2.85), 2, 0),
        (2, pytest.approx(1.85 / 2.85), 0, 2),
    ]


def test_fare_outliers_are_strictly_outside_iqr_bounds(spark, either_scale):
    fares = [-7.0, -6.0, *[3.0] * 3, *[6.0] * 4, 15.0, 15.5, NAN, math.inf, None]
    rows = [
        {"row_no": n, "pulocationid": 1, "trip_miles": 1.0, "base_passenger_fare": fare}
        for n, fare in enumerate(fares)
    ]
    rows += [
        rows[0] | {"row_no": 90, "trip_miles": 0.0},
        rows[0] | {"row_no": 91, "pulocationid": None},
    ]
    assert values(zones.fare_outliers(make_df(spark, schemas.TRIP_RECORD, rows))) == [
        (0, 1, -7.0, 3.0, 6.0, "low"),
        (10, 1, 15.5, 3.0, 6.0, "high"),
    ]


def test_frequent_routes(spark):
    silver_df = trips(spark, *[(1, 2)] * 7, *[(2, 2)] * 2, (2, 1), (0, 1))
    assert values(estimates.frequent_routes(silver_df, one_in=5)) == [
        (1, 2, 7, 10),
        (2, 2, 2, 10),
    ]
    assert estimates.frequent_routes(silver_df.limit(0)).isEmpty()


def test_trailing_vehicle_counts_use_calendar_day_window(spark):
    visits = [(0, ""), (0, "a"), (0, "a"), (6, "A"), (7, "a"), (20, "")]
    silver_df = events(
        spark,
        *(
            {"event_time": at(days=day), "vehicle_id": vehicle_id}
            for day, vehicle_id in visits
        ),
    )
    assert values(
        estimates.trailing_vehicle_counts(estimates.daily_vehicle_sketches(silver_df))
    ) == [
        (date(2026, 1, 1), 3, 2, 2),
        (date(2026, 1, 7), 1, 1, 3),
        (date(2026, 1, 8), 1, 1, 2),
        (date(2026, 1, 21), 1, 1, 1),
    ]


def test_large_vehicle_estimates_are_accurate_and_unaffected_by_duplicates(spark):
    silver_df = spark.range(300_000).selectExpr(
        "string(id % 200000) AS vehicle_id",
        "timestamp_seconds(id div 150000 * 86400) AS event_time",
    )

    def estimate_vehicle_counts(df):
        counts_df = estimates.trailing_vehicle_counts(
            estimates.daily_vehicle_sketches(df)
        )
        return values(counts_df.drop("record_count"))

    baseline = estimate_vehicle_counts(silver_df)
    assert [n for row in baseline for n in row[1:]] == pytest.approx(
        [150_000] * 3 + [200_000], rel=0.03
    )
    assert (
        estimate_vehicle_counts(silver_df.union(silver_df).repartition(11)) == baseline
    )
    assert estimate_vehicle_counts(silver_df.coalesce(1)) == baseline


def test_approx_speed_quantiles_are_observed_values_within_rank_tolerance(spark):
    fleet_df = spark.range(100_000, numPartitions=20).selectExpr(
        "id",
        "'fleet' AS vehicle_id",
        "now() AS event_time",
        "0D AS latitude",
        "0D AS longitude",
        "double(id * 7919 % 100000) + 1 AS speed",
    )
    points_df = (
        points(spark, {}, {"speed": NAN}, {"vehicle_id": None})
        .select(fleet_df.columns)
        .union(fleet_df)
    )
    vehicle_stats, fleet_stats = collect_dicts(
        estimates.approx_speed_quantiles(points_df).orderBy("record_count")
    )
    assert list(vehicle_stats.values()) == ["A", 1, 30.0, 30.0, 30.0]
    assert [fleet_stats[name] for name in ("p50", "p90", "p99")] == pytest.approx(
        [50_000, 90_000, 99_000], abs=500
    )
