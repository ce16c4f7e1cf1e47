"""Exact set similarity join for inputs with too many candidate pairs to enumerate.

Sets connected by rare shingles form a family, which is partitioned into blocks of bounded size. A tile
is a pair of blocks. It receives one copy of each set that has a candidate in the other block, computes all
intersection sizes by matrix multiplication, and returns a spanning forest of the matching pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.llm.components import contract, find_component_roots
from tripstrata.llm.frames import join_salted
from tripstrata.settings import get_parallelism
from tripstrata.sources.workspace import checkpoint_df

# Target number of shingles per block. Each set adds a fixed overhead, which also bounds the sets per block.
BLOCK_SHINGLES = 1 << 18
_SET_OVERHEAD = 256
_COLUMN_BATCH_SIZE = 2048


def intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return a matrix of shared shingle counts for every pair of a left set and a right set."""
    shared = np.intersect1d(left.flatten(), right.flatten())
    sizes = np.zeros((len(left), len(right)))
    sparse_matrices = []
    for sets in (left, right):
        shingles = sets.flatten().to_numpy()
        shared_idx = np.flatnonzero(np.isin(shingles, shared))
        shared_idx = shared_idx[np.argsort(shingles[shared_idx])]
        sparse_matrices.append(
            (
                len(sets),
                sets.value_parent_indices().to_numpy()[shared_idx],
                np.searchsorted(shared, shingles[shared_idx]),
            )
        )
    for start in range(0, len(shared), _COLUMN_BATCH_SIZE):
        width = min(_COLUMN_BATCH_SIZE, len(shared) - start)
        matrices = []
        for height, rows, columns in sparse_matrices:
            chunk = slice(*np.searchsorted(columns, [start, start + width]))
            matrices.append(np.zeros((height, width), np.float32))
            matrices[-1][rows[chunk], columns[chunk] - start] = 1
        sizes += matrices[0] @ matrices[1].T
    return sizes


def _with_blocks(entries: DataFrame) -> DataFrame:
    shingle_roots = entries.groupBy("shingle").agg(F.min("node").alias("root"))
    edges = (
        join_salted(entries, shingle_roots, "shingle")
        .filter("node != root")
        .select("node", "root")
        .distinct()
    )
    nodes = entries.groupBy("node").agg((F.max("size") + _SET_OVERHEAD).alias("weight"))
    nodes = nodes.join(
        find_component_roots(checkpoint_df(edges)), "node", "left"
    ).withColumn("family", F.coalesce("root", "node"))
    block_counts = nodes.groupBy("family").agg(
        F.ceil(F.sum("weight") / BLOCK_SHINGLES).alias("blocks")
    )
    block_expr = "pmod(xxhash64(node), blocks) AS block"
    node_blocks = join_salted(nodes, block_counts, "family").selectExpr(
        "node", "family", block_expr
    )
    return checkpoint_df(entries.join(node_blocks, "node"))


def tile_members(entries: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` and ``block``, once per tile ``(family, low, high)`` needing it."""
    entries = _with_blocks(entries)
    block_stats = entries.groupBy("shingle", F.col("block").alias("other")).agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.when(F.min("component") == F.max("component"), F.min("component")).alias(
            "sole_component"
        ),
    )
    candidate_filter = "least_size <= reach AND size <= most_reach AND NOT component <=> sole_component"
    tile_keys = (
        "family",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
    )
    candidates = join_salted(entries, block_stats, "shingle").filter(candidate_filter)
    return candidates.selectExpr("node", "component", "block", *tile_keys).distinct()


def find_links_by_tiles(
    entries: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return ``(node, root)`` edges connecting components whose sets reach ``threshold_pct`` Jaccard similarity.

    ``entries`` lists the rare shingles of each node, with its ``size``, ``reach`` and ``component``.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        sides = [
            tile.filter(tile["block"].to_numpy() == tile[column].to_numpy())
            for column in ("low", "high")
        ]
        left, right = (side["shingles"].combine_chunks() for side in sides)
        size_sums = np.add.outer(
            *(
                side.value_lengths().to_numpy().astype(np.int64)
                for side in (left, right)
            )
        )
        matches = np.nonzero(
            intersection_sizes(left, right) * (100 + threshold_pct)
            >= size_sums * threshold_pct
        )
        endpoints = [
            side["component"].to_numpy()[indices]
            for side, indices in zip(sides, matches)
        ]
        return pa.Table.from_batches(
            contract([pa.record_batch(endpoints, ["node", "root"])])
        )

    tile_keys = ["family", "low", "high"]
    num_partitions = get_parallelism(entries.sparkSession)
    tiled_sets = (
        tile_members(entries)
        .join(shingle_sets, "node")
        .repartition(num_partitions, *tile_keys)
    )
    return tiled_sets.groupBy(*tile_keys).applyInArrow(
        compare_tile, "node long, root long"
    )
