"""Skew-resistant operators match plain Python reference implementations."""

import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.rows import make_df, collect_dicts, values
from tripstrata.operators import graphs
from tripstrata.operators.joins import join_lookup
from tripstrata.operators.ordering import top_n_per_group, number_rows
from tripstrata.operators.quantiles import exact_median
from tripstrata.operators.slicing import Slicing
from tripstrata.settings import MIN_SLICE_ROWS, MAX_GRAPH_EDGES_PER_TASK


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    """Return (id, key, value) rows where most share a hot key and a third of all rows also share a value."""
    rng = random.Random(1)
    return [
        (
            (n, "hot", 50)
            if n % 3 == 0
            else (n, rng.choice(["hot"] * 6 + [None, None, "a"]), rng.randrange(100))
        )
        for n in range(900)
    ] + [(900, "single", 1)]


@pytest.fixture
def table(spark, skewed):
    return make_df(spark, "id long, key string, value long", skewed).repartition(5)


def test_hot_key_is_split_into_balanced_slices(spark, configure):
    configure(MIN_SLICE_ROWS.key, 1)
    df = spark.range(60_000).selectExpr(
        "id", "IF(id % 3 = 0, -1, id % 1000) AS key", "0 AS time"
    )
    slicing = Slicing.plan(df, ["key"], ["time", "id"])
    sizes = slicing.with_next(df, ["id"]).groupBy("key", "_slice").count()
    assert sizes.agg(F.max("count")).first()[0] < 60_000 / 10


def test_with_next_crosses_slice_boundaries(table, skewed, either_scale):
    result = Slicing.plan(table, ["key"], ["value", "id"]).with_next(table, ["id"])
    expected = {}
    for key in {row[1] for row in skewed}:
        ids = [
            id_
            for _, id_ in sorted((value, id_) for id_, k, value in skewed if k == key)
        ]
        expected |= dict(zip(ids, [*ids[1:], None]))
    assert values(result.select("id", F.col("next.id").alias("next"))) == sorted(
        expected.items()
    )


def test_with_totals_handles_ties_spanning_slices(table, skewed, either_scale):
    amount = F.col("id")
    totals = Slicing.plan(table, ["key"], ["value"]).with_totals(
        table,
        up_to={"a": amount},
        from_on={"b": amount},
        overall={"c": amount},
        spread_ties_by="id",
    )
    expected = []
    for id_, key, value in skewed:
        group = [(v, n) for n, k, v in skewed if k == key]
        prefix_sum = sum(n for v, n in group if v <= value)
        suffix_sum = sum(n for v, n in group if v >= value)
        expected.append((id_, prefix_sum, suffix_sum, sum(n for _, n in group)))
    assert values(totals, "id", "a", "b", "c") == expected


def test_exact_median(table, skewed, either_scale):
    medians = exact_median(table, ["key"], F.col("value").cast("double"), "median")
    assert dict(values(medians)) == {
        key: statistics.median(value for _, k, value in skewed if k == key)
        for _, key, _ in skewed
    }


def test_rows_are_numbered_across_partitions(table, skewed, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered = number_rows(table, [F.desc("value"), "id"])
    sorted_rows = sorted(skewed, key=lambda row: (-row[2], row[0]))
    assert values(numbered, "row_rank", "id") == [
        (n, row[0]) for n, row in enumerate(sorted_rows, start=1)
    ]


@pytest.mark.parametrize("threshold", [1000, 2])
def test_top_n_per_group(table, skewed, configure, threshold):
    configure("spark.sql.optimizer.windowGroupLimitThreshold", threshold)
    top_rows = top_n_per_group(table, ["key"], [F.desc("id")], 3)
    expected = {
        (id_, rank)
        for key in {row[1] for row in skewed}
        for rank, id_ in zip((1, 2, 3), (n for n, k, _ in reversed(skewed) if k == key))
    }
    assert values(top_rows, "id", "row_rank") == sorted(expected)


def test_lookup_join(spark, table, skewed, either_scale):
    lookup = make_df(
        spark, "key string, label int", [("hot", 1), ("hot", 2), ("unused", 3)]
    )
    joined = join_lookup(table, lookup, ["key"], "left", lookup_rows=3)
    expected = [
        (n, label)
        for n, key, _ in skewed
        for label in ((1, 2) if key == "hot" else (None,))
    ]
    assert values(joined, "id", "label") == expected


@pytest.fixture(params=["in tasks", "by joins"])
def either_method(request, configure):
    if request.param == "by joins":
        configure(MAX_GRAPH_EDGES_PER_TASK.key, 0)


def random_graph(num_nodes: int, num_edges: int) -> list[tuple]:
    rng = random.Random(2)
    return [
        (
            rng.randrange(num_nodes),
            rng.randrange(num_nodes),
            float(rng.randrange(1, 99)),
        )
        for _ in range(num_edges)
    ]


def test_connected_components_of_long_shuffled_chain(spark, either_method):
    chain = random.Random(3).sample(range(-100, 200), 300)
    edges = [*zip(chain, chain[1:]), (500, 500), (602, 601), (601, 602), (602, 603)]
    result = graphs.connected_components(
        make_df(spark, "source long, target long", edges)
    )
    expected = (
        dict.fromkeys(chain, -100) | {500: 500} | dict.fromkeys((601, 602, 603), 601)
    )
    assert values(result) == sorted(expected.items())


def test_shortest_paths(spark, either_method):
    edges = random_graph(20, 35)
    distances = np.full((20, 20), math.inf)
    for source, target, weight in edges:
        distances[source, target] = min(distances[source, target], weight)
    for via in range(20):
        distances = np.minimum(distances, distances[:, [via]] + distances[via])
    result = graphs.shortest_paths(
        make_df(spark, "source int, target int, weight double", edges)
    )
    assert values(result) == [
        (a, b, length)
        for (a, b), length in np.ndenumerate(distances)
        if a != b and length < math.inf
    ]


def test_page_rank_with_dangling_nodes_and_self_loops(spark, either_method):
    edges = [*random_graph(6, 12), (0, 6, 5.0), (1, 1, 9.0), (7, 2, 1.0)]
    adjacency = np.zeros((8, 8))
    for source, target, weight in edges:
        adjacency[source, target] += weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = 0.3 * adjacency / adjacency.sum(axis=1, keepdims=True) + 0.7 / 8
    result = graphs.page_rank(
        make_df(spark, "source int, target int, weight double", edges), damping=0.3
    )
    shares = [row["share"] for row in collect_dicts(result.orderBy("node"))]
    assert shares == pytest.approx(
        np.linalg.matrix_power(transition_matrix, 200)[0], abs=1e-12
    )


def test_empty_graphs(spark):
    edges = make_df(spark, "source int, target int, weight double", [])
    for algorithm in (
        graphs.connected_components,
        graphs.shortest_paths,
        graphs.page_rank,
    ):
        assert algorithm(edges).isEmpty()
