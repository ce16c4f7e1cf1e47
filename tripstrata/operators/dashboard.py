"""Dashboard queries. Each panel runs its own query against the serving table."""

import math
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.display import district_label, format_decimals, time_label
from tripstrata.functions.numbers import finite_or_null, is_finite, nan_to_null
from tripstrata.functions.times import event_date, event_hour, midnight
from tripstrata.operators.joins import join_lookup
from tripstrata.operators.ordering import top_n_rows, number_rows
from tripstrata.schemas import LABELLED_POINT, POINT_COLUMNS
from tripstrata.sources.workspace import checkpoint_df

MAX_MAP_POINTS = 2000
# The speed slider's range when no point has a speed, and the decimal places for map tooltips.
DEFAULT_SPEED_BOUNDS = (0.0, 100.0)
DISPLAY_DECIMALS = {"latitude": 5, "longitude": 5, "speed": 2}


@dataclass(frozen=True)
class Selection:
    """Selected dashboard filter values. Bounds are inclusive, and ``None`` means unbounded."""

    vehicle_id: str | None = None
    speed_min: float | None = None
    speed_max: float | None = None
    date_from: date | None = None
    date_to: date | None = None


def newest_first_order() -> list[Column]:
    """Return the sort order: time descending with nulls first, to match database ordering, then id descending."""
    return [F.desc_nulls_first("event_time"), F.desc("id")]


def has_coordinates(points: DataFrame) -> DataFrame:
    """Keep rows where both coordinates are non-null. Ranges are not validated, and NaN is kept."""
    return points.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def load_points(serving_df: DataFrame) -> DataFrame:
    """Return points with coordinates, labelling missing districts and replacing NaN speeds with null."""
    labelled = has_coordinates(serving_df).withColumns(
        {
            "speed": nan_to_null("speed"),
            "district_name": district_label("district_name"),
        }
    )
    return labelled.select(*LABELLED_POINT.names)


def filter_vehicle(points: DataFrame, vehicle_id: str | None = None) -> DataFrame:
    return (
        points
        if vehicle_id is None
        else points.filter(F.col("vehicle_id") == vehicle_id)
    )


def filter_speed(
    points: DataFrame, low: float | None = None, high: float | None = None
) -> DataFrame:
    """Keep rows with a speed in range. Null and NaN speeds are dropped even if the range is unbounded."""
    speed = F.col("speed")
    points = points.filter(speed.isNotNull() & ~F.isnan(speed))
    if low is not None and not math.isnan(low):
        points = points.filter(speed >= float(low))
    if high is not None and not math.isnan(high):
        points = points.filter(speed <= float(high))
    return points


def filter_dates(
    points: DataFrame, date_from: date | None = None, date_to: date | None = None
) -> DataFrame:
    """Filter by UTC date range, ignoring it unless both bounds are set. Null timestamps are always dropped."""
    event_time = F.col("event_time")
    if date_from is None or date_to is None:
        return points.filter(event_time.isNotNull())
    points = points.filter(event_time >= midnight(date_from))
    if date_to < date.max:
        points = points.filter(event_time < midnight(date_to + timedelta(days=1)))
    if "event_date" in points.columns:
        points = points.filter(F.col("event_date").between(date_from, date_to))
    return points


def filter_points(
    serving_df: DataFrame, selection: Selection = Selection()
) -> DataFrame:
    """Return the points matching the selection. Filters run before labelling to allow predicate pushdown."""
    points = filter_vehicle(serving_df, selection.vehicle_id)
    points = filter_speed(points, selection.speed_min, selection.speed_max)
    return load_points(filter_dates(points, selection.date_from, selection.date_to))


def vehicle_extremes(points: DataFrame) -> DataFrame:
    """Return two rows per vehicle: its minimum speed and time, and its maximum speed and time.

    These yield the same ``vehicle_options`` and ``filter_bounds`` as the full data, in a single scan.
    """
    min_max = (
        F.expr(f"struct({agg_fn}(speed) AS speed, {agg_fn}(event_time) AS event_time)")
        for agg_fn in ("min", "max")
    )
    return (
        points.groupBy("vehicle_id")
        .agg(F.array(*min_max).alias("ends"))
        .select("vehicle_id", F.inline("ends"))
    )


def vehicle_options(points: DataFrame) -> DataFrame:
    """Return the distinct vehicle ids, ranked in code point order."""
    vehicles = points.select("vehicle_id").dropna().distinct()
    return number_rows(vehicles, ["vehicle_id"]).select("row_rank", "vehicle_id")


def speed_bounds() -> list[Column]:
    low, high = DEFAULT_SPEED_BOUNDS
    return [
        F.coalesce(F.min("speed"), F.lit(low)).alias("speed_min"),
        F.coalesce(F.max("speed"), F.lit(high)).alias("speed_max"),
    ]


def date_bounds() -> list[Column]:
    return [
        event_date(F.min("event_time")).alias("date_min"),
        event_date(F.max("event_time")).alias("date_max"),
    ]


def filter_bounds(points: DataFrame) -> DataFrame:
    """Return one row with the bounds of the speed and date controls."""
    return points.agg(*speed_bounds(), *date_bounds())


def record_count() -> Column:
    return F.count("*").alias("record_count")


def vehicle_count() -> Column:
    return F.count_distinct("vehicle_id").alias("vehicle_count")


def mean_speed() -> Column:
    return F.coalesce(F.avg("speed"), F.lit(0.0)).alias("mean_speed")


def latest_event_time() -> Column:
    return F.max("event_time").alias("latest_event_time")


def kpi_summary(points: DataFrame) -> DataFrame:
    """Return one row with the four KPIs, even for empty input."""
    kpis = points.agg(
        record_count(), vehicle_count(), mean_speed(), latest_event_time()
    )
    return kpis.withColumn("latest_text", time_label("latest_event_time"))


def speed_histogram(
    points: DataFrame,
    bins: int = 30,
    bin_width: float | None = None,
    extremes: DataFrame | None = None,
) -> DataFrame:
    """Count points per non-empty speed bin.

    Uses ``bins`` equal-width bins from the minimum to the maximum finite speed; the last bin includes
    its upper edge. If ``bin_width`` is set, the edges are multiples of it instead, which saves a scan.
    Passing ``extremes``, a small table containing the minimum and maximum speeds, also saves that scan.
    """
    speeds = points.select("speed").filter(is_finite("speed"))
    if bin_width is not None:
        bin_index = F.floor(F.col("speed") / bin_width).cast("int")
        counts = speeds.groupBy(bin_index.alias("bin")).agg(record_count())
        start = F.col("bin") * float(bin_width)
        end = (F.col("bin") + 1) * float(bin_width)
    else:
        low, high = (
            (speeds if extremes is None else extremes)
            .agg(F.min("speed"), F.max("speed"))
            .first()
        )
        low, speed_range = (0.0, 0.0) if low is None else (low, high - low)
        bin_index = (
            F.floor((F.col("speed") - low) / speed_range * bins)
            if speed_range
            else F.lit(0)
        )
        counts = speeds.groupBy(
            F.least(bin_index, F.lit(bins - 1)).cast("int").alias("bin")
        ).agg(record_count())
        start, end = (
            low + (F.col("bin") + offset) * speed_range / bins for offset in (0, 1)
        )
    return counts.select(
        "bin", start.alias("bin_start"), end.alias("bin_end"), "record_count"
    )


def hourly_counts(points: DataFrame) -> DataFrame:
    """Count points per UTC hour of day across all dates."""
    return points.groupBy(event_hour().alias("event_hour")).agg(record_count())


def top_vehicles(points: DataFrame, limit: int = 10) -> DataFrame:
    """Return the vehicles with the most points, breaking ties by ascending id."""
    return _top_vehicles_by_count(
        points.groupBy("vehicle_id").agg(record_count()), limit
    )


def _top_vehicles_by_count(counts: DataFrame, limit: int) -> DataFrame:
    ranked = top_n_rows(
        counts.filter(F.col("vehicle_id").isNotNull()),
        [F.desc("record_count"), "vehicle_id"],
        limit,
    )
    return ranked.select("row_rank", "vehicle_id", "record_count")


class VehicleHourlyStats:
    """Filtered points pre-aggregated by vehicle and hour of day, so several panels share one scan."""

    def __init__(self, filtered_points: DataFrame):
        min_max = F.array(
            F.min(finite_or_null("speed")), F.max(finite_or_null("speed"))
        )
        self._sums = checkpoint_df(
            filtered_points.groupBy("vehicle_id", event_hour().alias("event_hour")).agg(
                record_count(),
                F.sum("speed").alias("speed_sum"),
                latest_event_time(),
                min_max.alias("ends"),
            )
        )
        self._records = F.coalesce(F.sum("record_count"), F.lit(0)).alias(
            "record_count"
        )

    def kpi_summary(self) -> DataFrame:
        mean = F.coalesce(F.sum("speed_sum") / F.sum("record_count"), F.lit(0.0)).alias(
            "mean_speed"
        )
        latest = F.max("latest_event_time").alias("latest_event_time")
        kpis = self._sums.agg(self._records, vehicle_count(), mean, latest)
        return kpis.withColumn("latest_text", time_label("latest_event_time"))

    def hourly_counts(self) -> DataFrame:
        return self._sums.groupBy("event_hour").agg(self._records)

    def top_vehicles(self, limit: int = 10) -> DataFrame:
        return _top_vehicles_by_count(
            self._sums.groupBy("vehicle_id").agg(self._records), limit
        )

    def speed_extremes(self) -> DataFrame:
        return self._sums.select(F.explode("ends").alias("speed"))


def rank_newest_first(points: DataFrame) -> DataFrame:
    """Add a newest-first ``row_rank`` to every point, for pagination by rank range."""
    return number_rows(points, newest_first_order())


def latest_records(points: DataFrame, limit: int = 100) -> DataFrame:
    """Return the latest points with their ``row_rank``."""
    latest = top_n_rows(
        points.select("id", *POINT_COLUMNS), newest_first_order(), limit
    )
    return latest.select("row_rank", *POINT_COLUMNS)


def speed_series(points: DataFrame, vehicle_id: str) -> DataFrame:
    """Return one vehicle's speeds, oldest first. The sort is distributed, so it scales to a fleet's id."""
    if vehicle_id is None:
        raise ValueError("A speed series needs a vehicle.")
    series = filter_vehicle(points, vehicle_id).select("id", "event_time", "speed")
    return number_rows(series, ["event_time", "id"]).select(
        "row_rank", "event_time", "speed"
    )


def format_values(points: DataFrame) -> DataFrame:
    """Add formatted coordinate and speed strings for tooltips."""
    return points.withColumns(
        {
            f"{name}_text": format_decimals(name, decimals)
            for name, decimals in DISPLAY_DECIMALS.items()
        }
    )


def _is_drawable() -> Column:
    return is_finite("latitude") & is_finite("longitude") & is_finite("speed")


def map_points(points: DataFrame, limit: int = MAX_MAP_POINTS) -> DataFrame:
    """Return the latest drawable points with their tooltip strings."""
    return format_values(latest_records(points.filter(_is_drawable()), limit))


def get_latest_panel_points(points: DataFrame, table_rows: int) -> DataFrame:
    """Return a subset of points that lets ``latest_records`` and ``map_points`` share one scan.

    Falls back to all points if too few of the latest are drawable.
    """
    limit = max(table_rows, 2 * MAX_MAP_POINTS)
    latest = checkpoint_df(points.orderBy(*newest_first_order()).limit(limit))
    row_count, drawable_count = latest.agg(
        F.count("*"), F.count_if(_is_drawable())
    ).first()
    return latest if row_count < limit or drawable_count >= MAX_MAP_POINTS else points


def inspect_table(table: DataFrame, limit: int = 5) -> DataFrame:
    """Return the rows with the lowest ids, adding the table's row count as ``total_rows``."""
    return (
        table.orderBy("id")
        .limit(limit)
        .withColumn("total_rows", F.lit(table.count()).cast("long"))
    )


def dashboard_cube(points: DataFrame) -> DataFrame:
    """Compute the KPIs by vehicle and date, by vehicle, by date and overall, labelled by ``grain``.

    Coarser grains are rolled up from finer ones, so the points are scanned and shuffled once, whereas
    a cube with a distinct count would shuffle them four times.
    """
    sum_cols = ("record_count", "speed_sum")

    def roll_up(
        df: DataFrame, keys: list[str], vehicle_count_expr: Column
    ) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            F.max("latest_event_time").alias("latest_event_time"),
            vehicle_count_expr.alias("vehicle_count"),
        )

    has_vehicle_id = F.col("vehicle_id").isNotNull().cast("long")
    by_vehicle_date = points.groupBy(
        "vehicle_id", event_date().alias("event_date")
    ).agg(record_count(), F.sum("speed").alias("speed_sum"), latest_event_time())
    by_vehicle = roll_up(by_vehicle_date, ["vehicle_id"], has_vehicle_id)
    grains = {
        "vehicle_date": by_vehicle_date.withColumn("vehicle_count", has_vehicle_id),
        "vehicle": by_vehicle,
        "date": roll_up(by_vehicle_date, ["event_date"], F.count("vehicle_id")),
        "all": roll_up(by_vehicle, [], F.count("vehicle_id")).filter(
            "record_count > 0"
        ),
    }
    cube = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (df.withColumn("grain", F.lit(grain)) for grain, df in grains.items()),
    )
    return cube.selectExpr(
        "grain",
        "vehicle_id",
        "event_date",
        "record_count",
        "vehicle_count",
        "speed_sum / record_count AS mean_speed",
        "latest_event_time",
    )


def saved_filter_kpis(points: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute the KPIs for every saved filter in two scans, regardless of the number of filters.

    Each point is joined to the filters for its own vehicle and those for all vehicles. To count distinct
    vehicles, each vehicle's matching filters are shuffled as a bitmap, 64 filters per row.
    """
    vehicle_scope_sql = "concat('=', vehicle_id)"
    scoped_filters = filters.withColumn(
        "scope", F.expr(f"coalesce({vehicle_scope_sql}, '*')")
    ).drop("vehicle_id")
    candidates = points.select(
        "vehicle_id",
        "event_time",
        "speed",
        event_date().alias("day"),
        F.explode(F.expr(f"array('*', {vehicle_scope_sql})")).alias("scope"),
    )
    matches = join_lookup(
        candidates, scoped_filters, ["scope"], "inner", filters.count()
    ).filter(
        """(speed_min IS NULL OR isnan(speed_min) OR speed >= speed_min)
        AND (speed_max IS NULL OR isnan(speed_max) OR speed <= speed_max)
        AND (date_from IS NULL OR date_to IS NULL OR day BETWEEN date_from AND date_to)"""
    )
    totals = matches.groupBy("filter_id").agg(
        record_count(), mean_speed(), latest_event_time()
    )
    vehicle_counts = (
        matches.filter(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id", F.shiftright("filter_id", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(filter_id & 63))) AS bits"))
        .withColumn("bit", F.explode(F.expr("sequence(0, 63)")))
        .filter("bit_get(bits, bit) = 1")
        .groupBy(F.expr("shiftleft(word, 6) + bit AS filter_id"))
        .agg(F.count("*").alias("vehicle_count"))
    )
    kpis = filters.join(totals, "filter_id", "left").join(
        vehicle_counts, "filter_id", "left"
    )
    return kpis.selectExpr(
        "filter_id",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("record_count", "vehicle_count", "mean_speed")
        ),
        "latest_event_time",
    )
