"""Graph algorithms over edge tables with ``source``, ``target`` and, where needed, ``weight``.

The graphs here are aggregates, such as the routes between a few hundred zones. Up to an edge count
limit they are solved in memory within tasks, which saves dozens of shuffles. Larger graphs get the
same results from iterative joins, checkpointed to the shared workspace.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.settings import MAX_GRAPH_EDGES_PER_TASK, get_parallelism
from tripstrata.sources.workspace import checkpoint_df

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CONVERGENCE_TOLERANCE = 1e-13
_ITERATIONS_PER_CHECK = 8


def _fits_in_a_task(edges: DataFrame) -> bool:
    return edges.count() <= MAX_GRAPH_EDGES_PER_TASK.get(edges.sparkSession)


def _index_nodes(edges: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes, and each edge's source and target as indexes into them."""
    endpoints = np.concatenate([edges["source"].to_numpy(), edges["target"].to_numpy()])
    nodes, indexes = np.unique(endpoints, return_inverse=True)
    return nodes, indexes[: len(edges)], indexes[len(edges) :]


def _cast_edges(edges: DataFrame, weighted: bool) -> DataFrame:
    weight = ["double(weight) AS weight"] if weighted else []
    return checkpoint_df(
        edges.selectExpr(
            "bigint(source) AS source", "bigint(target) AS target", *weight
        )
    )


def _components_in_task(edges: pa.Table) -> pa.Table:
    nodes, source, target = _index_nodes(edges)
    root = np.arange(len(nodes))
    while (root[source] != root[target]).any():
        endpoint_roots = root[source], root[target]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root != root[root]).any():
            root = root[root]
    return pa.table({"node": nodes, "component": nodes[root]})


def _components_by_joins(edges: DataFrame) -> DataFrame:
    """Alternate large-star and small-star steps (Kiveris et al., 2014) until only stars are left.

    Converges in a logarithmic number of iterations, regardless of graph diameter.
    """

    def with_min_neighbour(links: DataFrame) -> DataFrame:
        min_neighbours = links.groupBy("source").agg(
            F.least(F.min("target"), "source").alias("least")
        )
        return links.join(min_neighbours, "source")

    def symmetrize(links: DataFrame) -> DataFrame:
        return links.union(links.select("target", "source"))

    links = edges.filter("source != target").selectExpr(
        "greatest(source, target) AS source", "least(source, target) AS target"
    )
    while True:
        large_star = with_min_neighbour(symmetrize(links)).filter("target > source")
        small_star = with_min_neighbour(
            large_star.selectExpr("target AS source", "least AS target").distinct()
        )
        relinked = small_star.selectExpr(
            "explode(array(source, target)) AS source", "least AS target"
        )
        links = checkpoint_df(relinked.filter("source != target").distinct())
        degrees = (
            symmetrize(links)
            .groupBy("source")
            .agg(F.count("*").alias("degree"), F.min("target").alias("least"))
        )
        if degrees.filter("least < source AND degree > 1").isEmpty():
            break
    nodes = edges.selectExpr("explode(array(source, target)) AS source").distinct()
    return nodes.join(links, "source", "left").selectExpr(
        "source AS node", "coalesce(target, source) AS component"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node id in its weakly connected ``component``."""
    edges = _cast_edges(edges, weighted=False)
    if _fits_in_a_task(edges):
        return edges.groupBy().applyInArrow(
            _components_in_task, "node long, component long"
        )
    return _components_by_joins(edges)


def _shortest_paths_in_task(edges: pa.Table, num_shards: int) -> pa.Table:
    """Run Bellman-Ford from every start node in this task's shard."""
    nodes, source, target = _index_nodes(edges)
    weight = edges["weight"].to_numpy()
    paths = {"source": [nodes[:0]], "target": [nodes[:0]], "length": [weight[:0]]}
    for start in range(edges["share"][0].as_py(), len(nodes), num_shards):
        length = np.full(len(nodes), np.inf)
        length[start] = 0.0
        improved = length == 0.0
        while improved.any():
            prev_length = length.copy()
            active = improved[source]
            np.minimum.at(
                length, target[active], prev_length[source[active]] + weight[active]
            )
            improved = length < prev_length
        length[start] = np.inf
        reachable = np.isfinite(length)
        paths["source"].append(np.full(reachable.sum(), nodes[start]))
        paths["target"].append(nodes[reachable])
        paths["length"].append(length[reachable])
    return pa.table({name: np.concatenate(chunks) for name, chunks in paths.items()})


def _shortest_paths_by_joins(edges: DataFrame) -> DataFrame:
    """Extend the paths that improved in the last iteration by one edge, until none improves."""
    next_edges = edges.selectExpr("source AS target", "target AS beyond", "weight")
    direct_edges = edges.filter("source != target").groupBy("source", "target")
    paths = checkpoint_df(
        direct_edges.agg(F.min("weight").alias("length"), F.lit(True).alias("improved"))
    )
    while not paths.filter("improved").isEmpty():
        extended_paths = (
            paths.filter("improved")
            .join(next_edges, "target")
            .filter("source != beyond")
            .selectExpr(
                "source",
                "beyond AS target",
                "length + weight AS length",
                "true AS is_new",
            )
        )
        known_paths = paths.selectExpr("source", "target", "length", "false AS is_new")
        paths = checkpoint_df(
            known_paths.union(extended_paths)
            .groupBy("source", "target")
            .agg(
                F.min("length").alias("length"),
                F.expr("NOT min(length) <=> min(IF(is_new, NULL, length)) AS improved"),
            )
        )
    return paths.drop("improved")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest path ``length`` from each ``source`` to every other reachable ``target``.

    Edges are directed and weights must be positive.
    """
    edges = _cast_edges(edges, weighted=True)
    if not _fits_in_a_task(edges):
        return _shortest_paths_by_joins(edges)
    num_shards = min(get_parallelism(edges.sparkSession), 32)
    replicated_edges = edges.withColumn(
        "share", F.explode(F.expr(f"sequence(0, {num_shards - 1})"))
    )
    return (
        replicated_edges.repartition(num_shards, "share")
        .groupBy("share")
        .applyInArrow(
            lambda shard: _shortest_paths_in_task(shard, num_shards),
            "source long, target long, length double",
        )
    )


def _pagerank_in_task(edges: pa.Table, damping: float) -> pa.Table:
    nodes, source, target = _index_nodes(edges)
    weight = edges["weight"].to_numpy()
    transition_prob = damping * weight / np.bincount(source, weight)[source]
    residual = np.ones(len(nodes))
    visits = residual.copy()
    while residual.sum() > _CONVERGENCE_TOLERANCE * len(nodes):
        residual = np.bincount(target, residual[source] * transition_prob, len(nodes))
        visits += residual
    return pa.table({"node": nodes, "share": visits / visits.sum()})


def _pagerank_by_joins(edges: DataFrame, damping: float) -> DataFrame:
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    transitions = edges.join(out_weights, "source").selectExpr(
        "source AS node", "target", f"{damping!r}D * weight / leaving AS chance"
    )
    nodes = edges.selectExpr("explode(array(source, target)) AS node").distinct()
    # A self-loop with null probability carries each node's visits forward in the same aggregation.
    transitions = checkpoint_df(
        transitions.union(nodes.selectExpr("node", "node", "double(NULL)"))
    )
    state = nodes.selectExpr("node", "1D AS arriving", "1D AS visits")
    while True:
        for _ in range(_ITERATIONS_PER_CHECK):
            residual_sql = "coalesce(sum(arriving * chance), 0)"
            state = (
                state.join(transitions, "node")
                .groupBy(F.col("target").alias("node"))
                .agg(
                    F.expr(f"{residual_sql} AS arriving"),
                    F.expr(
                        f"max(IF(chance IS NULL, visits, NULL)) + {residual_sql} AS visits"
                    ),
                )
            )
        state = checkpoint_df(state)
        mean_residual, total_visits = state.agg(
            F.avg("arriving"), F.sum("visits")
        ).first()
        if mean_residual <= _CONVERGENCE_TOLERANCE:
            return state.select("node", (F.col("visits") / total_visits).alias("share"))


def page_rank(edges: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return each ``node``'s weighted PageRank as ``share``.

    The random walk teleports with probability 1 - ``damping``, and always from a dangling node. Ranks
    are therefore proportional to the expected visits of walks started once from every node.
    """
    if not 0 <= damping < 1:
        raise ValueError("The damping must be at least 0 and below 1.")
    edges = _cast_edges(edges, weighted=True)
    if _fits_in_a_task(edges):
        return edges.groupBy().applyInArrow(
            lambda graph: _pagerank_in_task(graph, damping), "node long, share double"
        )
    return _pagerank_by_joins(edges, damping)
