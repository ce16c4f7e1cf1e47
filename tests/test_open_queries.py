"""Check the deterministic output and accuracy guarantees of built-in queries that allow multiple valid results."""

import json
import math
from collections import Counter

import numpy as np
import pytest

from tests import promises, spheroid
from tests.comparison import assert_matches_sql
from tests.rows import collect_column, collect_dicts, values
from tripstrata.plans import (
    fleet,
    ingest,
    layers,
    predictions,
    serving,
    spatial,
    steps,
    streams,
    zones,
)
from tripstrata.plans.catalog import expand_fragments
from tripstrata.plans.data_folder import DataFolder
from tripstrata.schemas import EVENT_COLUMNS

POINT_COLUMNS_SQL = "vehicle_id, event_time, latitude, longitude, speed"
GEOMETRY_SQL = "{'x': longitude, 'y': latitude, 'srid': 4326} AS geom"
ROUTED_EVENTS_SQL = (
    "({{silver}}) WHERE pickup_location_id > 0 AND dropoff_location_id > 0"
)


@pytest.fixture
def sql(database):
    return lambda statement: database.execute(expand_fragments(statement)).fetchall()


@pytest.fixture
def check(database):
    return lambda result, statement: assert_matches_sql(
        result, database, expand_fragments(statement)
    )


def assert_new_ids(df, previous_max_id: int = 0) -> None:
    ids = collect_column(df, "id")
    assert len(set(ids)) == len(ids) and ids[0] > previous_max_id


def test_ingest_bronze(spark, data_dir, check):
    bronze = ingest.ingest_bronze(spark, data_dir)
    assert None not in collect_column(bronze, "ingestion_time")
    check(
        bronze.drop("ingestion_time"),
        "SELECT {{event_columns}}, event_time::DATE AS event_date FROM ({{message_events}})",
    )


def test_backfill_bronze_from_trips(spark, data_dir, check):
    bronze = ingest.backfill_bronze_from_trips(spark, data_dir)
    assert len(set(collect_column(bronze, "ingestion_time")) - {None}) == 1
    check(
        bronze.drop("ingestion_time"),
        "SELECT {{with_defaults}}, event_time::DATE AS event_date FROM ({{trip_events}})",
    )


def test_compact_bronze(spark, data_dir, check):
    check(
        layers.compact_bronze(spark, data_dir),
        """SELECT event_date, count(*) AS row_count, count(DISTINCT vehicle_id) AS vehicle_count,
        max(ingestion_time) AS last_ingestion_time, 1::BIGINT AS file_count FROM bronze_events GROUP BY 1""",
    )


def test_stream_serve_points(spark, data_dir, check):
    serving_df = streams.stream_serve_points(spark, data_dir)
    assert_new_ids(serving_df)
    check(
        serving_df.drop("id"),
        f"SELECT {POINT_COLUMNS_SQL}, {GEOMETRY_SQL} FROM ({{{{silver}}}})",
    )


def test_sample_map_points(spark, data_dir, sql, check):
    sample = spatial.sample_map_points(spark, data_dir)
    check(
        sample.groupBy("cell_y", "cell_x", "weight").count(),
        """SELECT floor(latitude * 20)::INT AS cell_y, floor(longitude * 20)::INT AS cell_x,
        count(*) / least(count(*), 50) AS weight, least(count(*), 50) AS count
        FROM gps_points WHERE {{is_on_earth}} GROUP BY 1, 2""",
    )
    ((median_id, total),) = sql(
        "SELECT median(id), count(*) FROM gps_points WHERE {{is_on_earth}}"
    )
    lower_half_weight = sum(
        weight for id_, weight in values(sample, "id", "weight") if id_ <= median_id
    )
    assert lower_half_weight / total == pytest.approx(0.5, abs=0.1)


def test_standby_positions(spark, data_dir, sql):
    area_filter = "latitude BETWEEN 20.5 AND 22.5 AND longitude BETWEEN 105.5 AND 107"
    coords = np.array(
        sql(f"SELECT latitude, longitude FROM gps_points WHERE {area_filter}")
    )
    clusters = np.array(values(spatial.standby_positions(spark, data_dir)))
    squared_distances = ((coords[:, None] - clusters[:, 1:3]) ** 2).sum(axis=2)
    assignments = squared_distances.argmin(axis=1)
    assert (
        list(clusters[:, 3]) == list(np.bincount(assignments)) and len(clusters) == 20
    )
    assert all(
        math.dist(coords[assignments == n].mean(axis=0), clusters[n, 1:3]) <= 0.005
        for n in range(20)
    )
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.01 * ((coords - coords.mean(axis=0)) ** 2).sum()
    )


def test_approx_vehicle_counts(spark, data_dir, check):
    # Vehicle cardinality is low enough for the sketch estimates to be exact.
    check(
        fleet.approx_vehicle_counts(spark, data_dir),
        """WITH days AS (SELECT event_time::DATE AS day, vehicle_id FROM ({{silver}}))
        SELECT day AS event_date, count(*) AS record_count, count(DISTINCT vehicle_id) AS day_vehicles,
        (SELECT count(DISTINCT vehicle_id) FROM days AS week WHERE week.day BETWEEN days.day - 6 AND days.day)
        AS week_vehicles FROM days GROUP BY day""",
    )


def test_approx_speed_quantiles(spark, data_dir, sql):
    speeds = dict(
        sql(
            "SELECT vehicle_id, list(speed ORDER BY speed) FROM ({{speed_readings}}) GROUP BY 1"
        )
    )
    actual = values(fleet.approx_speed_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        vehicle: len(readings) for vehicle, readings in speeds.items()
    }
    for vehicle, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                n
                for n, speed in enumerate(speeds[vehicle], start=1)
                if speed == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_zone_travel_times(spark, data_dir, sql):
    edges = sql(
        f"SELECT pickup_location_id, dropoff_location_id, median(trip_time) FROM {ROUTED_EVENTS_SQL}"
        " AND isfinite(trip_time) AND trip_time > 0 AND pickup_location_id <> dropoff_location_id GROUP BY 1, 2"
    )
    direct_times = {(a, b): seconds for a, b, seconds in edges}
    shortest_times = np.full((max(map(max, direct_times)) + 1,) * 2, math.inf)
    shortest_times[tuple(zip(*direct_times))] = list(direct_times.values())
    for via in range(len(shortest_times)):
        shortest_times = np.minimum(
            shortest_times, shortest_times[:, [via]] + shortest_times[via]
        )
    assert values(zones.zone_travel_times(spark, data_dir)) == [
        (a, b, seconds, direct_times.get((a, b)))
        for (a, b), seconds in np.ndenumerate(shortest_times)
        if a != b and seconds < math.inf
    ]


def test_zone_flow_rank(spark, data_dir, sql):
    routes = np.array(
        sql(f"SELECT pickup_location_id, dropoff_location_id FROM {ROUTED_EVENTS_SQL}")
    )
    ids, endpoint_indices = np.unique(routes, return_inverse=True)
    flows = np.zeros((len(ids), len(ids)))
    np.add.at(flows, tuple(endpoint_indices.reshape(routes.shape).T), 1)
    edge_weights = np.where(flows.any(axis=1, keepdims=True), flows, 1)
    transitions = 0.85 * edge_weights / edge_weights.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(ids)
    expected = np.column_stack(
        [
            ids,
            np.linalg.matrix_power(transitions, 512)[0],
            flows.sum(axis=1),
            flows.sum(axis=0),
        ]
    )
    assert np.array(values(zones.zone_flow_rank(spark, data_dir))) == pytest.approx(
        expected, abs=1e-12, rel=0
    )


VALID_TRIPS_SQL = (
    "trip_records WHERE isfinite(trip_miles) AND trip_miles > 0 AND trip_time > 0"
)
VALID_FARE_SQL = "if(isfinite(base_passenger_fare) AND base_passenger_fare > 0, base_passenger_fare, NULL)"
VALID_SPEED_SQL = "if(isfinite(speed) AND speed >= 0, speed, NULL)"


def error_ratio(predictions_df, baseline: float, agg_fn) -> float:
    """Return the model's absolute error relative to that of a constant baseline prediction."""
    rows = values(predictions_df)
    assert all(0 <= predicted < math.inf for _, _, predicted in rows)
    labels, predicted = np.array([row[1:] for row in rows if row[1] is not None]).T
    return agg_fn(abs(predicted - labels)) / agg_fn(abs(baseline - labels))


def test_predict_trip_time(spark, data_dir, sql, check):
    result = predictions.predict_trip_time(spark, data_dir)
    check(
        result.drop("predicted_seconds"),
        f"SELECT row_no, trip_time FROM {VALID_TRIPS_SQL} AND pickup_datetime >= '2025-05-22'",
    )
    ((baseline,),) = sql(
        f"SELECT median(trip_time) FROM {VALID_TRIPS_SQL} AND pickup_datetime < '2025-05-22'"
    )
    assert error_ratio(result, baseline, np.median) <= 0.35


def test_predict_fare(spark, data_dir, sql, check):
    result = predictions.predict_fare(spark, data_dir)
    check(
        result.drop("predicted_fare"),
        f"SELECT row_no, {VALID_FARE_SQL} AS known_fare FROM {VALID_TRIPS_SQL} AND pickup_datetime >= '2025-05-22'",
    )
    ((baseline,),) = sql(
        f"SELECT median({VALID_FARE_SQL}) FROM {VALID_TRIPS_SQL} AND pickup_datetime < '2025-05-22'"
    )
    assert error_ratio(result, baseline, np.median) <= 0.2


def test_predict_point_speed(spark, data_dir, sql, check):
    result = predictions.predict_point_speed(spark, data_dir)
    valid_points_sql = "gps_points WHERE {{is_on_earth}}"
    check(
        result.drop("predicted_speed"),
        f"SELECT id, {VALID_SPEED_SQL} AS known_speed FROM {valid_points_sql} AND event_time >= '2025-02-24'",
    )
    ((baseline,),) = sql(
        f"SELECT median({VALID_SPEED_SQL}) FROM {valid_points_sql} AND event_time < '2025-02-24'"
    )
    assert error_ratio(result, baseline, np.mean) <= 0.7


def test_forecast_zone_demand(spark, data_dir, sql):
    counts = sql(
        "SELECT pickup_location_id, datediff('hour', TIMESTAMPTZ '2025-03-03', event_time) AS hour, count(*)"
        " FROM ({{silver}}) WHERE pickup_location_id > 0 AND event_time >= '2025-03-03' AND hour < 672 GROUP BY 1, 2"
    )
    zone, hour, count = np.array(counts).T
    trips = np.zeros((zone.max() + 1, 4, 168))
    trips[zone, hour // 168, hour % 168] = count
    trips = trips[trips[:, :3].any(axis=(1, 2))]
    actual, forecast = np.array(
        [row[2:] for row in values(predictions.forecast_zone_demand(spark, data_dir))]
    ).T
    assert list(actual) == list(trips[:, 3].ravel()) and forecast.min() >= 0
    assert ((forecast - actual) ** 2).mean() <= 0.6 * (
        (trips[:, 2].ravel() - actual) ** 2
    ).mean()
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.2)


def test_trip_anomaly_scores(spark, data_dir, sql):
    scores = dict(
        values(
            predictions.trip_anomaly_scores(spark, data_dir), "row_no", "anomaly_score"
        )
    )
    is_anomaly = dict(
        sql(
            "SELECT row_no, base_passenger_fare < 0 OR isfinite(speed) AND speed > 150 FROM trip_records"
        )
    )
    assert scores.keys() == is_anomaly.keys()
    assert min(
        scores[row_no] for row_no in is_anomaly if is_anomaly[row_no]
    ) > np.quantile(list(scores.values()), 0.9)


def test_encode_events(spark, data_dir, sql):
    payloads = [
        json.loads(row["message"])
        for row in collect_dicts(steps.encode_events(spark, data_dir))
    ]
    trips_sql = "(SELECT {{with_defaults}} FROM ({{trip_events}}))"
    expected = sql(
        f"SELECT * REPLACE (epoch_us(event_time) AS event_time) FROM {trips_sql}"
    )
    for event in payloads:
        epoch_micros = (
            event["event_time"]
            and np.datetime64(event["event_time"], "us").astype(int).item()
        )
        event["event_time"] = epoch_micros
    assert Counter(
        tuple(event[name] for name in EVENT_COLUMNS) for event in payloads
    ) == Counter(
        tuple(None if value != value else value for value in row) for row in expected
    )


def test_format_values(spark, data_dir, sql):
    speeds = dict(sql("SELECT id, speed FROM ({{located_points}})"))
    formatted = dict(values(steps.format_values(spark, data_dir), "id", "speed_text"))
    assert formatted.keys() == speeds.keys()
    for id_, speed in speeds.items():
        assert (
            formatted[id_] is None
            if speed is None
            else abs(float(formatted[id_]) - speed) <= 0.005 + 1e-9
        )


def test_index_points_by_location(spark, data_dir, check):
    result = serving.index_points_by_location(spark, data_dir)
    check(
        result.select("id", "latitude", "longitude"),
        "SELECT id, latitude, longitude FROM gps_points",
    )
    bounds = promises.check_place_blocks(collect_dicts(result), 64) | {0: (None,) * 4}
    assert set(values(result, "block_no", "south", "north", "west", "east")) == {
        (n, *box) for n, box in bounds.items()
    }


def test_index_points_by_vehicle(spark, data_dir, check):
    result = serving.index_points_by_vehicle(spark, data_dir)
    check(
        result.select(*result.columns[:4]),
        "SELECT id, vehicle_id, event_time, speed FROM gps_points",
    )
    promises.check_vehicle_blocks(rows := collect_dicts(result), 64)
    for vehicle_rows in promises.group_rows(
        rows, lambda row: row["vehicle_id"]
    ).values():
        rows_by_block = promises.group_rows(vehicle_rows, lambda row: row["block_no"])
        for block_rows in rows_by_block.values():
            times = [row["event_time"] for row in block_rows if row["event_time"]]
            expected = (
                len(vehicle_rows),
                len(rows_by_block),
                min(times, default=None),
                max(times, default=None),
            )
            assert {tuple(row.values())[5:] for row in block_rows} == {expected}


def test_minimum_fleet_schedule(spark, data_dir):
    trips = collect_dicts(DataFolder(spark, data_dir).read("trip_records"))
    promises.check_duties(
        trips, collect_dicts(fleet.minimum_fleet_schedule(spark, data_dir))
    )


def test_export_vehicle_tracks(spark, data_dir):
    points = collect_dicts(DataFolder(spark, data_dir).points())
    promises.check_tracks(
        points, collect_dicts(fleet.export_vehicle_tracks(spark, data_dir))
    )


def test_plan_empty_moves(spark, data_dir, sql):
    trips_sql = "(FROM trip_records WHERE pickup_datetime IS NOT NULL AND pulocationid > 0 AND dolocationid > 0)"
    medians_sql = "SELECT pulocationid, quantile_disc(latitude, 0.5), quantile_disc(longitude, 0.5)"
    centres = {
        zone: centre
        for zone, *centre in sql(
            f"{medians_sql} FROM {trips_sql} WHERE {{{{is_on_earth}}}} GROUP BY ALL"
        )
    }
    surpluses = Counter()
    for day, pickup_zone, dropoff_zone in sql(
        f"SELECT pickup_datetime::DATE, pulocationid, dolocationid FROM {trips_sql}"
    ):
        if pickup_zone in centres and dropoff_zone in centres:
            surpluses[day, pickup_zone] -= 1
            surpluses[day, dropoff_zone] += 1
    plan = collect_dicts(zones.plan_empty_moves(spark, data_dir))
    assert (
        Counter(
            {(row["trip_date"], row["location_id"]): row["surplus"] for row in plan}
        )
        == surpluses
    )
    for day in promises.group_rows(plan, lambda row: row["trip_date"]).values():
        sources, sinks = (
            [row for row in day if sign * row["surplus"] > 0] for sign in (1, -1)
        )
        assert len(sources) + len(sinks) == len(day) and not any(
            row["moves"] for row in sinks
        )
        sink_ids = [row["location_id"] for row in sinks]
        origins = [centres[row["location_id"]] for row in sources]
        cost = np.array(
            [
                [spheroid.metres(*origin, *centres[sink_id]) for sink_id in sink_ids]
                for origin in origins
            ]
        )
        outflows = [dict(move.values() for move in row["moves"]) for row in sources]
        flow = np.array(
            [[moves.get(sink_id, 0) for sink_id in sink_ids] for moves in outflows]
        )
        supply_and_demand = (
            np.abs([row["surplus"] for row in nodes]) for nodes in (sources, sinks)
        )
        promises.check_min_cost_flow(cost, *supply_and_demand, flow, slack=0.002)
        assert all(
            row["day_distance_m"] == pytest.approx((cost * flow).sum(), rel=1e-8)
            for row in day
        )
