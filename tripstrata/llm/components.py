"""Connected components of a document graph, with a bounded number of edges per task."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.llm.frames import join_salted, store
from tripstrata.settings import MAX_GRAPH_EDGES_PER_TASK
from tripstrata.sources.workspace import checkpoint_df

_MIN_EDGES = 32


def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges to one edge from each node to the smallest node in its local component."""
    edge_arrays = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if edge_arrays:
        nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
        roots = np.arange(len(nodes))
        endpoints = endpoints.reshape(2, -1)
        while np.not_equal(*(endpoint_roots := roots[endpoints])).any():
            np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[has_parent], "root": nodes[roots[has_parent]]}
        )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a ``node`` to a smaller ``root``.

    The root itself gets no row. Each partition is first contracted locally. Components that span
    partitions are then merged by iterative joins: in each iteration a node keeps only its smallest root,
    its other roots are attached to that one, and pointer jumping halves the path lengths.
    """
    num_partitions = max(
        math.ceil(
            edges.count()
            / max(MAX_GRAPH_EDGES_PER_TASK.get(edges.sparkSession), _MIN_EDGES)
        ),
        1,
    )
    edges = store(
        edges.repartition(num_partitions).mapInArrow(contract, "node long, root long"),
        "components",
    )
    while num_partitions > 1:
        min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
        reparented = edges.join(min_roots, "node").selectExpr(
            "IF(root = least, node, root) AS node",
            "least AS root",
            "root != least AS moved",
        )
        with_grandparents = join_salted(
            reparented, min_roots.withColumnRenamed("node", "root"), "root", "left"
        )
        updated_edges = checkpoint_df(
            with_grandparents.groupBy(
                "node", F.coalesce("least", "root").alias("root")
            ).agg(F.expr("bool_or(moved OR least IS NOT NULL)").alias("moved"))
        )
        edges = updated_edges.drop("moved")
        if not updated_edges.filter("moved").count():
            break
    return edges


def with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``, given the result of ``find_component_roots``."""
    return (
        df.join(roots, "node", "left")
        .withColumn("component", F.coalesce("root", "node"))
        .drop("root")
    )
