"""Aggregate tables updated by incremental loads and streams, and the jobs that export and compact them."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tripstrata import schemas
from tripstrata.operators import totals
from tripstrata.sources.loads import LOAD_ID, STORED_AT, IncrementalAggregate
from tripstrata.sources.tables import (
    Table,
    rebalance_by,
    overwrite_layer,
    require_disjoint_paths,
)

GOLD = IncrementalAggregate(schemas.RUNNING_GOLD, totals.add_up_vehicles)
POSITIONS = IncrementalAggregate(schemas.LATEST_POSITIONS, totals.newest_positions)
WINDOW_KPIS = IncrementalAggregate(
    schemas.WINDOW_KPIS, totals.add_up_windows, ("event_date",)
)
ZONE_DEMAND = IncrementalAggregate(
    schemas.ZONE_DEMAND, totals.add_up_demand, ("event_date",)
)
SHIFTS = IncrementalAggregate(schemas.SHIFTS, totals.join_shifts)

SUMMARIES_BY_KIND = {
    "gold": GOLD,
    "positions": POSITIONS,
    "window-kpis": WINDOW_KPIS,
    "zone-demand": ZONE_DEMAND,
    "shifts": SHIFTS,
}


def _get_summary(kind: str) -> IncrementalAggregate:
    if kind not in SUMMARIES_BY_KIND:
        raise ValueError(
            f"There are no totals of kind {kind}. Choose from: {', '.join(SUMMARIES_BY_KIND)}"
        )
    return SUMMARIES_BY_KIND[kind]


def export_totals(spark: SparkSession, kind: str, source: Table, target: Table) -> None:
    """Overwrite ``target`` with one row per key of running gold, positions, window-kpis, zone-demand or shifts."""
    require_disjoint_paths(spark, source.path, target.path)
    overwrite_layer(_get_summary(kind).read(spark, source), target)


def compact_totals(
    spark: SparkSession, kind: str, source: Table, target: Table
) -> None:
    """Write a compacted copy of running gold, positions, window-kpis, zone-demand or shifts by merging older loads.

    Stop the stream first, then resume it from its checkpoint against the copy. The latest load is kept
    separate because the stream may replay it. Older loads must not be redelivered to the copy.
    """
    require_disjoint_paths(spark, source.path, target.path)
    summary = _get_summary(kind)
    loads_df = summary.loads(spark, source)
    is_latest_load = (
        F.col(LOAD_ID) == loads_df.agg(F.max_by(LOAD_ID, STORED_AT)).first()[0]
    )
    compacted_df = summary.combined(loads_df.filter(~is_latest_load)).withColumn(
        LOAD_ID, F.lit("compacted")
    )
    output_df = loads_df.filter(is_latest_load).unionByName(
        compacted_df, allowMissingColumns=True
    )
    overwrite_layer(
        rebalance_by(output_df, summary.partition_by),
        target,
        [*summary.partition_by, LOAD_ID],
    )
