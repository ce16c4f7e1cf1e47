import random

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from tests.promises import check_min_cost_flow, check_duties
from tests.rows import at, make_df, collect_dicts, values
from tripstrata import schemas
from tripstrata.operators.duties import assign_min_fleet_duties
from tripstrata.operators.rebalancing import solve_min_cost_transport, plan_empty_moves
from tripstrata.operators.recurrences import rank_chains, with_clamped_walk
from tripstrata.settings import MIN_SLICE_ROWS

FIELDS = (
    "pickup_datetime",
    "pulocationid",
    "dolocationid",
    "trip_time",
    "latitude",
    "longitude",
)


def make_trips_df(spark, trips):
    rows = (dict(zip(FIELDS, trip), row_no=7 * i - 50) for i, trip in enumerate(trips))
    return make_df(spark, schemas.TRIP_RECORD, rows)


def test_duty_count_agrees_with_maximum_matching_for_hot_zone_across_midnight(
    spark, either_scale
):
    rng, zones = random.Random(1), [1, 1, 1, 2, 3]
    pickup_minutes = (
        rng.choice([20, 23.5, 24, 27]) * 60 + 5 * round(rng.gauss(0, 8))
        for _ in range(400)
    )
    trips = [
        (at(minutes=minute), *rng.choices(zones, k=2), 300 * rng.randint(1, 20))
        for minute in pickup_minutes
    ]
    invalid_trips = [
        (None, 1, 1, 60),
        (at(), 0, 1, 60),
        (at(), 1, None, 60),
        (at(), 1, 1, 0),
        (at(), 1, 1, 86_401),
    ]
    trips_df = make_trips_df(
        spark, trips + [(at(hours=23), 2, 1, 600)] * 150 + invalid_trips
    )
    check_duties(
        collect_dicts(trips_df), collect_dicts(assign_min_fleet_duties(trips_df))
    )


def test_wait_bounds_are_inclusive_at_microsecond_precision(spark):
    gaps = [-0.000001, 0, 60, 60.000001]
    pairs = (
        ((at(), 9, zone, 86_400), (at(86_400 + gap), zone, 8, 1))
        for zone, gap in enumerate(gaps, 1)
    )
    trips = [trip for pair in pairs for trip in pair]
    duties = assign_min_fleet_duties(make_trips_df(spark, trips), wait_seconds=60)
    later_trips = values(duties, "row_no", "trip_no", "duty_count")[1::2]
    assert [row[1:] for row in later_trips] == [(1, 6), (2, 6), (2, 6), (1, 6)]


def test_empty_input_yields_no_duties_or_moves(spark):
    assert (
        assign_min_fleet_duties(make_trips_df(spark, [])).isEmpty()
        and plan_empty_moves(make_trips_df(spark, [])).isEmpty()
    )


def test_recursively_chunked_clamped_walk_matches_sequential_loop(spark, configure):
    configure(MIN_SLICE_ROWS.key, 8)
    rng, steps, expected = random.Random(2), [], []
    for key, length in enumerate((1, 8, 64, 700)):
        value = 0
        for position in range(1, length + 1):
            low, high = (
                sorted(rng.sample(range(-50, 50), 2))
                if rng.random() < 0.05
                else (-99, 99)
            )
            steps.append((key, position, low, high))
            expected.append((*steps[-1], value))
            value = min(max(value, low), high)
    assert (
        values(
            with_clamped_walk(
                make_df(spark, "key int, place long, low long, high long", steps), "key"
            )
        )
        == expected
    )


def test_long_chain_is_ranked_from_head(spark):
    nodes = random.Random(3).sample(range(1000), 100)
    ranked = rank_chains(
        make_df(
            spark, "node long, before long", [*zip(nodes, [None, *nodes]), (-1, None)]
        )
    )
    assert values(ranked) == sorted(
        [(-1, -1, 0), *((node, nodes[0], hops) for hops, node in enumerate(nodes))]
    )


@settings(max_examples=300, deadline=None)
@given(
    strategies.integers(0, 10**6),
    strategies.integers(1, 9),
    strategies.integers(1, 9),
    strategies.integers(1, 50),
)
def test_min_cost_transport_leaves_no_negative_cycle(
    seed, num_sources, num_sinks, cost_bound
):
    rng = np.random.default_rng(seed)
    cost, feasible_flow = (
        rng.integers(low, high, (num_sources, num_sinks))
        for low, high in ((0, cost_bound), (1, 4))
    )
    supply_and_demand = feasible_flow.sum(axis=1), feasible_flow.sum(axis=0)
    check_min_cost_flow(
        cost,
        *supply_and_demand,
        solve_min_cost_transport(cost / 7, *supply_and_demand),
        slack=0,
    )


def test_empty_moves_minimize_total_distance_where_greedy_fails(spark):
    """Zones lie on the equator at longitudes 0, 2, 3 and 5. Zone 9 has no coordinates, so its trip is excluded."""
    round_trips = [
        (at(), zone, zone, 60, 0.0, lon)
        for zone, lon in ((1, 0.0), (2, 2.0), (3, 3.0), (4, 5.0))
    ]
    plan = plan_empty_moves(
        make_trips_df(spark, [*round_trips, (at(), 2, 3), (at(), 4, 1), (at(), 1, 9)])
    )
    assert values(plan, "location_id", "surplus", "moves") == [
        (1, 1, [{"to_location_id": 2, "vehicles": 1}]),
        (2, -1, []),
        (3, 1, [{"to_location_id": 4, "vehicles": 1}]),
        (4, -1, []),
    ]
    assert plan.first().day_distance_m == pytest.approx(
        6_378_137 * np.radians(4), abs=0.01
    )
