"""Rendezvous hashing (Thaler and Ravishankar, 1998) over weighted shards, in pure Spark SQL.

Each shard is scored for a record by hashing the record's key with the shard id, and the record goes to
the shard with the lowest score. Scores do not depend on other shards, so adding a shard only moves records
into it, and removing one moves only its own. Scores are exponentially distributed with the shard's weight
as the rate (Schindelhauer and Schomaker, 2005), so a shard's expected share is proportional to its weight.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.llm.frames import number_in_groups, shields_columns

# Either a count of equally weighted shards with ids from 0, or a mapping from shard id to weight.
ShardSpec = int | Mapping[int, float]


def _resolve_shard_weights(shards: ShardSpec) -> dict[int, float]:
    raw_weights = dict.fromkeys(range(shards), 1) if isinstance(shards, int) else shards
    weights = {int(shard): float(weight) for shard, weight in raw_weights.items()}
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "There must be a shard, and every weight must be positive and finite."
        )
    return weights


def shard_for_key(key: Column | str, shards: ShardSpec) -> Column:
    """Return the id of the shard that a key is assigned to.

    Keys are hashed as strings, so widening an integer column preserves assignments. Null is a valid key.
    """
    hash_col = F.xxhash64((F.col(key) if isinstance(key, str) else key).cast("string"))
    candidates_sql = ", ".join(
        f"({shard:d} AS shard, {weight!r}D AS weight)"
        for shard, weight in _resolve_shard_weights(shards).items()
    )

    def score_shard(key_hash: Column, candidate: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key_hash, candidate["shard"]), 12) + 0.5
        ) / 2.0**52
        return F.struct(
            (-F.log(uniform) / candidate["weight"]).alias("bid"),
            candidate["shard"].alias("shard"),
        )

    def select_shard(key_hash: Column) -> Column:
        return F.array_min(
            F.transform(
                F.expr(f"array({candidates_sql})"), lambda x: score_shard(key_hash, x)
            )
        )["shard"]

    # Passing the hash through a one-element array computes it once rather than once per shard.
    return F.transform(F.array(hash_col), select_shard)[0]


@shields_columns
def assign_shards(
    rows: DataFrame,
    shards: ShardSpec,
    key: str = "doc_id",
    identity: Sequence[str] = (),
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based position within the shard.

    Slots are ordered by a hash of the key and the ``identity`` columns. If keys are not unique, pass
    ``identity`` columns that distinguish the rows, so that even a heavily skewed key is numbered by many
    tasks. Rows with equal or null keys share a shard and get distinct slots. Assignment does not depend
    on the text. Empty input gives an empty result.
    """
    sharded = rows.withColumn("_llm_shard", shard_for_key(key, shards))
    order_cols = [F.col(name) for name in (key, *identity)]
    numbered = number_in_groups(
        sharded,
        "_llm_shard",
        len(_resolve_shard_weights(shards)),
        F.xxhash64(*order_cols),
        order_cols,
        "slot",
    )
    return numbered.withColumn("shard", F.col("_llm_shard")).drop("_llm_shard")


def find_reassigned_rows(
    rows: DataFrame, old_shards: ShardSpec, new_shards: ShardSpec, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that resharding would move, with their ``old_shard`` and ``new_shard``."""
    assignments = rows.withColumns(
        {
            "old_shard": shard_for_key(key, old_shards),
            "new_shard": shard_for_key(key, new_shards),
        }
    )
    return assignments.filter("old_shard != new_shard")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` partitioned by shard, with a contiguous slot range in each file."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
