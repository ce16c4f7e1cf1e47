"""Sequential recurrences parallelised by recursive doubling, so no task has to process a whole group."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.operators.joins import join_lookup
from tripstrata.settings import MIN_SLICE_ROWS
from tripstrata.sources.workspace import checkpoint_df

# Pickle this module's UDFs by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _compose_prefix_clamps(chunk: pa.Table) -> pa.Table:
    """Add the ``floor`` and ``ceiling`` of all preceding rows' clamps composed (an exclusive prefix scan)."""
    chunk, int64_info = chunk.sort_by("place"), np.iinfo(np.int64)
    bounds = np.c_[
        [int64_info.min, int64_info.max],
        np.stack([chunk[name].to_numpy()[:-1] for name in ("low", "high")]),
    ]
    for stride in (1 << bit for bit in range(len(chunk).bit_length())):
        bounds[:, stride:] = np.clip(bounds[:, :-stride], *bounds[:, stride:])
    return chunk.append_column("floor", [bounds[0]]).append_column(
        "ceiling", [bounds[1]]
    )


def _clamped(
    value: Column | str, low_col: str = "low", high_col: str = "high"
) -> Column:
    return F.least(F.greatest(value, low_col), high_col)


def with_clamped_walk(steps: DataFrame, key: str) -> DataFrame:
    """Add the running ``value`` before each row. It starts at 0 per key and each row clamps it to ``[low, high]``.

    ``place`` must number each key's rows consecutively from 1. Successive clamps compose into one, so
    chunks are reduced in parallel, and a recursive scan over the results gives each chunk's start value.
    """
    chunk_size = max(MIN_SLICE_ROWS.get(steps.sparkSession), 8)
    chunks = steps.withColumn("chunk", F.expr(f"(place - 1) DIV {chunk_size}"))
    schema = chunks.selectExpr("*", "low AS floor", "high AS ceiling").schema
    prefix_clamps = checkpoint_df(
        chunks.groupBy(key, "chunk").applyInArrow(_compose_prefix_clamps, schema)
    )
    chunk_clamps = prefix_clamps.filter(F.col("place") % chunk_size == 0).select(
        key,
        (F.col("chunk") + 1).alias("place"),
        _clamped("floor").alias("low"),
        _clamped("ceiling").alias("high"),
    )
    start_value = F.lit(0)
    if full_chunk_count := chunk_clamps.count():
        chunk_values = with_clamped_walk(chunk_clamps, key)
        chunk_starts = chunk_values.select(
            key, F.col("place").alias("chunk"), _clamped("value").alias("start")
        )
        prefix_clamps = join_lookup(
            prefix_clamps, chunk_starts, [key, "chunk"], "left", full_chunk_count
        )
        start_value = F.coalesce("start", start_value)
    return prefix_clamps.select(
        *steps.columns, _clamped(start_value, "floor", "ceiling").alias("value")
    )


def rank_chains(links: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``head`` of its chain and its distance from the head in ``hops``.

    ``before`` holds each node's predecessor, or null for a head. Pointer jumping doubles the distance
    covered per iteration, so a chain of a million nodes takes twenty. No two unresolved nodes point at
    the same node, so the join keys are never skewed.
    """
    unresolved_df = checkpoint_df(
        links.selectExpr(
            "node",
            "coalesce(before, node) AS head",
            "bigint(before IS NOT NULL) AS hops",
            "before IS NULL AS is_done",
        )
    )
    resolved_df = unresolved_df.filter("is_done")
    unresolved_df = unresolved_df.filter("NOT is_done")
    while not unresolved_df.isEmpty():
        targets = resolved_df.union(unresolved_df).selectExpr(
            "node AS head", "struct(head, hops, is_done) AS onward"
        )
        updated_df = unresolved_df.join(targets, "head")
        updated_df = checkpoint_df(
            updated_df.selectExpr(
                "node", "onward.head", "hops + onward.hops AS hops", "onward.is_done"
            )
        )
        resolved_df = resolved_df.union(updated_df.filter("is_done"))
        unresolved_df = updated_df.filter("NOT is_done")
    return resolved_df.drop("is_done")
