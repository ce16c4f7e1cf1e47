"""Exact quantiles per group, without collecting a group's values in one task as ``median`` does."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.operators.joins import join_lookup
from tripstrata.operators.slicing import Slicing
from tripstrata.sources.workspace import checkpoint_df

# percentile_approx has a relative rank error of at most 1 / _ACCURACY. The median bounds allow for twice that.
_ACCURACY = 100
_MEDIAN_QUANTILE_BOUNDS = (0.5 - 2 / _ACCURACY, 0.5 + 2 / _ACCURACY)


def build_value_counts(
    df: DataFrame, keys: Sequence[str], value: Column, *extra_aggs: Column
) -> DataFrame:
    """Count each ``value`` per group as ``copies``, including nulls, and compute any ``extra_aggs``.

    The result is checkpointed, so quantiles and totals can share a single scan of the input.
    """
    return checkpoint_df(
        df.groupBy(*keys, value.alias("value")).agg(
            F.count("*").alias("copies"), *extra_aggs
        )
    )


def collapse_tails(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Replace values well below or above their group's median with negative or positive infinity.

    This reduces cardinality while preserving ranks, so a finite median of the result is exact regardless
    of the accuracy of the estimated bounds. The input is scanned twice; keys must not be null.
    """
    bound_aggs = (
        F.percentile_approx(name, _MEDIAN_QUANTILE_BOUNDS, _ACCURACY).alias(
            f"_middle_{name}"
        )
        for name in columns
    )
    bounds_df = checkpoint_df(df.groupBy(*keys).agg(*bound_aggs))
    collapsed_columns = {}
    for name in columns:
        value = F.col(name)
        bounds = F.col(f"_middle_{name}")
        collapsed_columns[name] = (
            F.when(value < bounds[0], -math.inf)
            .when(value > bounds[1], math.inf)
            .otherwise(value)
        )
    return (
        join_lookup(df, bounds_df, keys, "inner", bounds_df.count())
        .withColumns(collapsed_columns)
        .select(*df.columns)
    )


def values_at_ranks(
    df: DataFrame, keys: Sequence[str], value: Column, rank_exprs: Mapping[str, str]
) -> DataFrame:
    """Return each group's non-null values at the given 1-based ranks in ascending order.

    ``rank_exprs`` maps each output column to a SQL expression for its rank in terms of the group size ``n``.
    Equal values are counted before the shuffle, and a cumulative count locates each rank.
    """
    return _values_at_ranks_from_counts(
        build_value_counts(df.filter(value.isNotNull()), keys, value), keys, rank_exprs
    )


def _values_at_ranks_from_counts(
    value_counts: DataFrame, keys: Sequence[str], rank_exprs: Mapping[str, str]
) -> DataFrame:
    non_null_counts = value_counts.filter(F.col("value").isNotNull()).select(
        *keys, "value", "copies"
    )
    cumulative_counts = Slicing.plan(non_null_counts, keys, ["value"]).with_totals(
        non_null_counts,
        up_to={"last_place": F.col("copies")},
        overall={"n": F.col("copies")},
    )
    rank_aggs = (
        F.expr(
            f"max(IF(({rank_sql}) BETWEEN last_place - copies + 1 AND last_place, value, NULL))"
        ).alias(name)
        for name, rank_sql in rank_exprs.items()
    )
    return cumulative_counts.groupBy(*keys).agg(*rank_aggs)


def exact_median(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Return the median of each group with a non-null value, averaging the middle two for an even count."""
    return median_from_counts(
        build_value_counts(df.filter(value.isNotNull()), keys, value), keys, output_col
    )


def median_from_counts(
    value_counts: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Compute the ``exact_median`` from the output of ``build_value_counts``."""
    middle_values = _values_at_ranks_from_counts(
        value_counts, keys, {"low": "(n + 1) div 2", "high": "n div 2 + 1"}
    )
    return middle_values.select(*keys, F.expr("low / 2 + high / 2").alias(output_col))
