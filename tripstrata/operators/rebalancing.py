"""Fleet rebalancing: minimise the distance empty vehicles travel from surplus zones to deficit zones.

Spark aggregates trips into a surplus per day and zone. Each day is then a transportation problem over
zones, whose size does not grow with the trip count, and the days are solved in parallel.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions import geodesy
from tripstrata.functions.times import event_date
from tripstrata.operators.repairs import zone_centres
from tripstrata.operators.trips import filter_routed_trips
from tripstrata.settings import get_parallelism
from tripstrata.sources.workspace import checkpoint_df

# Pickle this module's UDFs by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Caps each day at a million routes, the worst case being half of the zones supplying the other half.
MAX_ZONES = 2000


def solve_min_cost_transport(
    cost: np.ndarray, supply: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Return the row-to-column flow matrix that minimises total ``cost``, using successive shortest paths.

    An augmenting path may cancel earlier flow. Row and column potentials keep reduced costs non-negative,
    so Dijkstra's algorithm applies, and each path is augmented by its bottleneck capacity.
    """
    flow = np.zeros(cost.shape, np.int64)
    supply = supply.copy()
    demand = demand.copy()
    row_potential = np.zeros(len(supply))
    column_potential = np.zeros(len(demand))
    while supply.any():
        source = int(supply.argmax())
        column_distances = np.full(len(demand), np.inf)
        predecessor = np.zeros(len(demand), int)
        is_settled = np.zeros(len(demand), bool)
        visited_rows, frontier, column, path_length = {}, [source], None, 0.0
        while column is None or not demand[column]:
            for row in frontier:
                visited_rows[row] = column, path_length
                new_distances = (
                    path_length + cost[row] - row_potential[row] - column_potential
                )
                is_shorter = (new_distances < column_distances) & ~is_settled
                column_distances[is_shorter], predecessor[is_shorter] = (
                    new_distances[is_shorter],
                    row,
                )
            column = int(np.where(is_settled, np.inf, column_distances).argmin())
            is_settled[column], path_length = True, column_distances[column]
            frontier = [
                row
                for row in np.flatnonzero(flow[:, column]).tolist()
                if row not in visited_rows
            ]
        for row, (_, row_distance) in visited_rows.items():
            row_potential[row] += path_length - row_distance
        column_potential[is_settled] -= path_length - column_distances[is_settled]

        forward_edges, reverse_edges = [(predecessor[column], column)], []
        while (row := forward_edges[-1][0]) != source:
            previous_column = visited_rows[row][0]
            reverse_edges.append((row, previous_column))
            forward_edges.append((predecessor[previous_column], previous_column))
        bottleneck = min(
            supply[source], demand[column], *(flow[edge] for edge in reverse_edges)
        )
        for edges, delta in ((forward_edges, bottleneck), (reverse_edges, -bottleneck)):
            for edge in edges:
                flow[edge] += delta
        supply[source] -= bottleneck
        demand[column] -= bottleneck
    return flow


def _plan_day(routes: pa.Table) -> pa.Table:
    """Given all of one day's surplus-to-deficit routes, return those that are assigned ``vehicles``."""
    routes = routes.sort_by(
        [("location_id", "ascending"), ("to_location_id", "ascending")]
    )
    shape = len(routes["location_id"].unique()), -1
    cost, supply, demand = (
        routes[name].to_numpy().reshape(shape)
        for name in ("metres", "surplus", "shortage")
    )
    flow = solve_min_cost_transport(cost, supply[:, 0], demand[0]).ravel()
    return routes.append_column("vehicles", [flow]).filter(flow > 0)


def _daily_surpluses(trips: DataFrame) -> DataFrame:
    """Return non-zero surpluses (drop-offs minus pickups) per ``trip_date`` and zone, with its ``centre``."""
    valid_trips = filter_routed_trips(trips)
    centres = zone_centres(valid_trips, "pulocationid").withColumnRenamed(
        "pulocationid", "location_id"
    )
    if centres.count() > MAX_ZONES:
        raise ValueError(
            f"Empty moves are planned between at most {MAX_ZONES} zones. Merge neighbouring ones."
        )
    for zone_col in ("pulocationid", "dolocationid"):
        valid_trips = valid_trips.join(
            F.broadcast(centres.select(F.col("location_id").alias(zone_col))),
            zone_col,
            "semi",
        )
    zone_deltas = valid_trips.select(
        event_date("pickup_datetime").alias("trip_date"),
        F.expr("stack(2, dolocationid, 1, pulocationid, -1) AS (location_id, change)"),
    )
    surpluses = zone_deltas.groupBy("trip_date", "location_id").agg(
        F.sum("change").alias("surplus")
    )
    return checkpoint_df(
        surpluses.filter("surplus != 0").join(F.broadcast(centres), "location_id")
    )


def plan_empty_moves(trips: DataFrame) -> DataFrame:
    """Return the ``surplus``, outbound ``moves`` and day's total metres per UTC date and unbalanced zone.

    Both ends of a trip are attributed to its pickup date. Distances are between zone centres, and trips
    from or to a zone without a centre are excluded.
    """
    keys = ["trip_date", "location_id"]
    surpluses = _daily_surpluses(trips)
    deficit_zones = surpluses.filter("surplus < 0")
    deficit_zones = deficit_zones.selectExpr(
        "trip_date",
        "location_id AS to_location_id",
        "-surplus AS shortage",
        "centre AS goal",
    )
    surplus_zones = surpluses.filter("surplus > 0").repartition(
        get_parallelism(trips.sparkSession), "trip_date"
    )
    routes = surplus_zones.join(deficit_zones, "trip_date").withColumn(
        "metres", geodesy.distance(F.col("centre"), F.col("goal"))
    )
    routes = routes.drop("centre", "goal")
    planned_routes = routes.groupBy("trip_date").applyInArrow(
        _plan_day, routes.selectExpr("*", "surplus AS vehicles").schema
    )
    moves = planned_routes.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("to_location_id", "vehicles"))).alias(
            "moves"
        ),
        F.sum(F.col("vehicles") * F.col("metres")).alias("metres"),
    )
    day_distance = (
        F.sum("metres").over(Window.partitionBy("trip_date")).alias("day_distance_m")
    )
    moves_or_empty = F.coalesce("moves", F.array()).alias("moves")
    return surpluses.join(moves, keys, "left").select(
        *keys, "surplus", moves_or_empty, day_distance
    )
