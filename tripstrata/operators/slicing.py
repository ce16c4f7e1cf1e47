"""Exact window calculations over skewed groups that are too large for one task.

A window sends each group to a single task, but one fleet's id may account for a third of all rows.
As in a sample sort, a small sample supplies cut points that range-partition the large groups into
equally sized slices. The window then runs per slice, after one shuffle, and the small amount of
state that crosses slice boundaries is merged separately. Small groups are not split.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstrata.operators.joins import join_null_safe
from tripstrata.settings import MIN_SLICE_ROWS, get_parallelism

# Approximate upper bound on the number of cut points, which limits the data collected and broadcast.
MAX_SLICES = 50_000
_TARGET_SLICE_ROWS = 2_000_000
_SAMPLES_PER_SLICE = 32


def max_rows_per_slice(spark: SparkSession, total_rows: int) -> int:
    """Return the maximum number of rows one task should process for a table of this size."""
    num_slices = min(
        MAX_SLICES, max(4 * get_parallelism(spark), total_rows // _TARGET_SLICE_ROWS)
    )
    return max(MIN_SLICE_ROWS.get(spark), total_rows // num_slices, 1)


@dataclass(frozen=True)
class _RunningSum:
    """A sum over the current row, its ties, and the ``earlier`` and/or ``later`` rows of its group."""

    name: str
    amount: Column
    earlier: bool
    later: bool

    def within(self, partition_cols: Sequence[str], order: Sequence[str]) -> Column:
        window = Window.partitionBy(*partition_cols)
        if self.earlier != self.later:
            window = window.orderBy(*map(F.asc if self.earlier else F.desc, order))
        return F.sum(self.amount).over(window)

    def carried(self, keys: Sequence[str], on_cut: Column) -> Column:
        """Return the offset to add to each slice's local sums, given one subtotal row per slice."""
        carry = F.when(on_cut, F.col(self.name)).otherwise(0)
        for is_included, direction in ((self.earlier, F.asc), (self.later, F.desc)):
            if is_included:
                window = Window.partitionBy(*keys).orderBy(direction("_slice"))
                preceding_sum = F.sum(self.name).over(
                    window.rowsBetween(Window.unboundedPreceding, -1)
                )
                carry += F.coalesce(preceding_sum, F.lit(0))
        return carry.alias(self.name)


@dataclass(frozen=True)
class Slicing:
    """Cut points that split a table's large groups into slices. The ``order`` columns must not be null."""

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        max_rows: int | None = None,
    ) -> "Slicing":
        """Sample the rows to choose cut points, which affect load balancing but never the result.

        ``max_rows`` is an upper bound on the row count and avoids counting ``df``. The size of the
        unfiltered table is sufficient, and Parquet metadata provides it without a scan.
        """
        spark = df.sparkSession
        total_rows = df.count() if max_rows is None else max_rows
        slice_size = max_rows_per_slice(spark, total_rows)
        if total_rows <= slice_size:
            return cls(keys, order)
        samples_per_slice = min(slice_size, _SAMPLES_PER_SLICE)
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("cut"))
        cuts = (
            df.select(*keys, F.struct(*order).alias("cut"))
            .sample(samples_per_slice / slice_size, seed=1)
            .withColumn("is_cut", row_number % samples_per_slice == 0)
            .filter("is_cut")
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_set("cut")).alias("_cuts"))
        )
        collected_cuts = cuts.toArrow()
        if not collected_cuts.num_rows:
            return cls(keys, order)
        max_cuts = pc.max(pc.list_value_length(collected_cuts["_cuts"])).as_py()
        return cls(
            keys, order, spark.createDataFrame(collected_cuts, cuts.schema), max_cuts
        )

    def _assign(self, df: DataFrame, assignments_sql: str) -> DataFrame:
        """Assign rows to slices by exploding ``assignments_sql``, a SQL array of structs, into columns.

        The expression may use ``_below``, the number of the group's cut points before the row, and
        ``_on_cut``. The generator also keeps Spark from inlining the binary search into later filters.
        """
        with_cuts = join_null_safe(df, F.broadcast(self.cuts), self.keys).withColumns(
            {"_value": F.struct(*self.order), "_below": F.lit(0)}
        )
        for bit in reversed(range(self.most_cuts.bit_length())):
            step = 1 << bit
            search_sql = (
                f"IF(get(_cuts, _below + {step - 1}) < _value, _below + {step}, _below)"
            )
            with_cuts = with_cuts.withColumn("_below", F.expr(search_sql))
        with_cuts = with_cuts.withColumn(
            "_on_cut", F.expr("get(_cuts, _below) <=> _value")
        )
        return with_cuts.select(*df.columns, F.inline(F.expr(assignments_sql)))

    def with_next(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add a ``next`` struct holding ``columns`` of the following row, null for a group's last row.

        The sort key must be unique. The row at a cut point starts one slice and is duplicated at the
        end of the previous slice, so every row's successor is in the same slice.
        """
        if self.cuts is None:
            sliced = df.withColumns({"_slice": F.lit(0), "_is_copy": F.lit(False)})
        else:
            row_sql = "struct(_below + int(_on_cut) AS _slice, false AS _is_copy)"
            copy_sql = "struct(_below AS _slice, true AS _is_copy)"
            sliced = self._assign(
                df, f"IF(_on_cut, array({row_sql}, {copy_sql}), array({row_sql}))"
            )
        window = Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)
        row_number = F.row_number().over(window)
        linked = sliced.withColumns(
            {
                "next": F.lead(F.struct(*columns)).over(window),
                "position": F.shiftleft(F.col("_slice").cast("long"), 32) + row_number,
                "_at_cut": (row_number == 1)
                | F.lead("_is_copy", 1, False).over(window),
            }
        )
        return linked.filter(~F.col("_is_copy")).drop("_is_copy")

    def collapse_runs(
        self, df: DataFrame, aggregations: Mapping[str, Column], per: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate each maximal run of linked rows (gaps and islands) within each value of ``per``.

        ``df`` holds rows from ``with_next`` with two more columns: ``first_id``, the row's own id, and
        ``next_id``, the id of the row that would continue the run, or null if the run must end. Each
        of the ``aggregations`` must read the column of its own name and support re-aggregation.
        """

        def merge_segments(
            segments: DataFrame, partition_cols: Sequence[str]
        ) -> DataFrame:
            window = Window.partitionBy(*partition_cols).orderBy("position")
            continues_run = F.lag("next_id").over(window).eqNullSafe(F.col("first_id"))
            return (
                segments.withColumn("_run", F.count_if(~continues_run).over(window))
                .groupBy(*partition_cols, "_run")
                .agg(
                    F.min("position").alias("position"),
                    F.min_by("first_id", "position").alias("first_id"),
                    F.max_by("next_id", "position").alias("next_id"),
                    F.bool_or("_at_cut").alias("_at_cut"),
                    *(agg_expr.alias(name) for name, agg_expr in aggregations.items()),
                )
            )

        runs = merge_segments(df, [*self.keys, *per, "_slice"])
        if self.cuts is not None:
            # Only runs at a slice boundary can span slices; every other run gets its own partition key.
            runs = runs.withColumn(
                "_alone", F.when(~F.col("_at_cut"), F.col("position"))
            )
            runs = merge_segments(runs, [*self.keys, *per, "_alone"])
        return runs.select(*self.keys, *per, "first_id", *aggregations)

    def with_totals(
        self,
        df: DataFrame,
        up_to: Mapping[str, Column] | None = None,
        from_on: Mapping[str, Column] | None = None,
        overall: Mapping[str, Column] | None = None,
        spread_ties_by: str | None = None,
    ) -> DataFrame:
        """Add per-group running sums (``up_to``), reverse running sums (``from_on``) and totals (``overall``).

        Amounts must not be null, and rows with equal sort keys are included in each other's sums. A key
        with too many ties for one slice ends up as a cut point. Rows on a cut point form their own slice
        and all have the same sums, so they need no window and can be salted by ``spread_ties_by``.
        """
        sum_specs = [
            *(
                _RunningSum(name, amount, earlier=True, later=False)
                for name, amount in (up_to or {}).items()
            ),
            *(
                _RunningSum(name, amount, earlier=False, later=True)
                for name, amount in (from_on or {}).items()
            ),
            *(
                _RunningSum(name, amount, earlier=True, later=True)
                for name, amount in (overall or {}).items()
            ),
        ]
        if self.cuts is None:
            return df.withColumns(
                {spec.name: spec.within(self.keys, self.order) for spec in sum_specs}
            )

        sliced = self._assign(
            df,
            "array(struct(2 * _below + int(_on_cut) AS _slice, _cuts IS NOT NULL AS _is_cut))",
        )
        slice_keys = [*self.keys, "_slice"]
        on_cut = F.col("_slice") % 2 == 1
        slice_offsets = (
            sliced.filter("_is_cut")
            .groupBy(*slice_keys)
            .agg(*(F.sum(spec.amount).alias(spec.name) for spec in sum_specs))
            .select(
                *slice_keys,
                F.struct(
                    *(spec.carried(self.keys, on_cut) for spec in sum_specs)
                ).alias("_carry"),
            )
        )
        salt = F.lit(0)
        if spread_ties_by:
            salt = F.when(
                on_cut,
                F.pmod(
                    F.hash(spread_ties_by), F.lit(4 * get_parallelism(df.sparkSession))
                ),
            )
        local_sums = sliced.withColumn("_share", salt).withColumns(
            {
                spec.name: spec.within([*slice_keys, "_share"], self.order)
                for spec in sum_specs
            }
        )
        totals = {
            spec.name: F.when(on_cut, 0).otherwise(F.col(spec.name))
            + F.coalesce(F.col("_carry")[spec.name], F.lit(0))
            for spec in sum_specs
        }
        return (
            join_null_safe(local_sums, F.broadcast(slice_offsets), slice_keys)
            .withColumns(totals)
            .select(*df.columns, *totals)
        )
