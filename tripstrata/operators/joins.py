"""Join helpers that choose a strategy from known row counts instead of optimizer estimates."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.settings import MAX_BROADCAST_ROWS

_SALT_BUCKETS = 16


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, lookup_rows: int
) -> DataFrame:
    """Join a large table to a lookup table of at most ``lookup_rows`` rows.

    A small lookup is broadcast to avoid shuffling the large side. A larger one is replicated across
    salt buckets, which spreads a hot key even if its rows are identical; adaptive query execution
    splits it further.
    """
    if lookup_rows <= MAX_BROADCAST_ROWS.get(df.sparkSession):
        return df.join(F.broadcast(lookup), list(on), how)
    salted = df.withColumn(
        "_salt",
        F.pmod(F.hash(F.spark_partition_id(), *df.columns), F.lit(_SALT_BUCKETS)),
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_,
        (
            F.col(key).eqNullSafe(F.col(right_key))
            for key, right_key in right_keys.items()
        ),
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )
