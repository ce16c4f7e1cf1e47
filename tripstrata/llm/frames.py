"""DataFrame helpers shared by the corpus operators. All of them tolerate skewed keys."""

import inspect
import uuid
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.operators.ordering import top_n_per_group
from tripstrata.settings import MAX_BROADCAST_ROWS, get_parallelism
from tripstrata.sources.workspace import checkpoint_df, new_workspace

# For Parquet tables with megabyte-sized rows: the writer must check its buffer size after every row.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}

_NUM_SALTS = 4
_ROWS_PER_SALT = 4096
_BUCKETS_PER_TASK = 8
_SAMPLE_MARGIN = 1.25
_SAMPLE_HASH_RANGE = 1 << 40


def shields_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Prevent columns of an operator's first argument from colliding with its internal ``_llm_`` columns."""

    @wraps(operator)
    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        bound = inspect.signature(operator).bind(*args, **kwargs)
        df, *other_args = bound.args
        aliases = {
            name: f"given_{uuid.uuid4().hex}"
            for name in df.columns
            if name.lower().startswith("_llm_")
        }
        if not aliases:
            return operator(*args, **kwargs)
        result = operator(df.withColumnsRenamed(aliases), *other_args, **bound.kwargs)
        return result.withColumnsRenamed(
            {alias: name for name, alias in aliases.items()}
        )

    return wrapper


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared workspace, so later reads can prune columns."""
    path = new_workspace(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_salted(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table of any size to a DataFrame, salting the join key to handle skew.

    Rows with the same key are spread over several tasks, even if they are identical, and adaptive query
    execution splits those partitions further.
    """
    salted = df.withColumn("_llm_salt", F.spark_partition_id() % _NUM_SALTS)
    replicated = lookup.withColumn(
        "_llm_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    )
    return salted.join(
        replicated, [*([on] if isinstance(on, str) else on), "_llm_salt"], how
    ).drop("_llm_salt")


def compute_hot_key_salts(df: DataFrame, key: str) -> DataFrame:
    """Return the most frequent values of ``key`` and the number of salts ``join_with_hot_keys`` should use for each.

    Only a few values per task are returned. The rest have too small a share of the rows to cause stragglers.
    """
    num_buckets = _BUCKETS_PER_TASK * get_parallelism(df.sparkSession)
    cores = df.sparkSession.sparkContext.defaultParallelism
    hot_keys = (
        df.groupBy(key).count().filter(F.col("count") > _ROWS_PER_SALT).coalesce(cores)
    )
    num_salts = F.least(F.ceil(F.col("count") / _ROWS_PER_SALT), F.lit(num_buckets))
    return (
        hot_keys.orderBy(F.desc("count"), key)
        .limit(num_buckets)
        .select(key, num_salts.alias("_llm_salts"))
    )


def join_with_hot_keys(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str, hot_keys: DataFrame
) -> DataFrame:
    """Join a narrow DataFrame to a lookup table that is too wide to replicate for every salt.

    Adaptive query execution detects no skew here, since only the join output is large. Rows with a key from
    ``compute_hot_key_salts`` are salted by a hash of ``salt_by``, and only those keys' lookup rows are replicated.
    """
    hot_keys = F.broadcast(hot_keys)
    num_salts = F.coalesce("_llm_salts", F.lit(1))
    salted = df.join(hot_keys, key, "left").withColumn(
        "_llm_salt", F.pmod(F.xxhash64(salt_by), num_salts)
    )
    replicated = lookup.join(hot_keys, key, "left").withColumn(
        "_llm_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_llm_salts")
        .join(replicated.drop("_llm_salts"), [key, "_llm_salt"])
        .drop("_llm_salt")
    )


def join_broadcast_or_salted(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, lookup_rows: int
) -> DataFrame:
    """Join a narrow lookup table of at most ``lookup_rows`` rows, broadcasting it if small and salting otherwise.

    Neither strategy inspects the non-key columns of ``df``, which may be large and of any type.
    """
    if lookup_rows <= MAX_BROADCAST_ROWS.get(df.sparkSession):
        return df.join(F.broadcast(lookup), list(on), how)
    return join_salted(df, lookup, on, how)


def _doc_id_hash_fraction() -> Column:
    """Hash ``doc_id`` to a deterministic value in [0, 1)."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLE_HASH_RANGE)) / _SAMPLE_HASH_RANGE


def sample_per_class(df: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows per non-null value of ``label_col``, using a hash of ``doc_id``.

    Rows are prefiltered map-side at a per-class rate, so little more than the sample is shuffled.
    """
    df = df.filter(F.col(label_col).isNotNull())
    rates = checkpoint_df(
        df.groupBy(label_col).agg(
            (_SAMPLE_MARGIN * limit / F.count("*")).alias("_llm_rate")
        )
    )
    with_rates = join_broadcast_or_salted(
        df, rates, [label_col], "inner", rates.count()
    ).withColumn("_llm_draw", _doc_id_hash_fraction())
    candidates = with_rates.filter(F.col("_llm_draw") < F.col("_llm_rate"))
    sampled = top_n_per_group(
        candidates, [label_col], ["_llm_draw", F.xxhash64(*df.columns)], limit
    )
    return sampled.drop("_llm_rate", "_llm_draw", "row_rank")


def training_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return the ``labels`` columns plus ``text`` for at most ``limit`` documents per class of the binary ``label_col``.

    Labels are sampled first, so only the sample is broadcast and no other text is shuffled.
    """
    is_positive = F.col(label_col).cast("int") > 0
    hash_fraction = _doc_id_hash_fraction()
    counts = labels.agg(F.count_if(is_positive), F.count_if(~is_positive)).first()
    positive, negative = (
        labels.filter(
            in_class & (hash_fraction < _SAMPLE_MARGIN * limit / max(count, 1))
        )
        .orderBy(hash_fraction, *labels.columns)
        .limit(limit)
        for in_class, count in zip((is_positive, ~is_positive), counts)
    )
    joined = docs.select("doc_id", "text").join(
        F.broadcast(positive.union(negative)), "doc_id"
    )
    # Deduplicate by doc_id, which may repeat on either side of the join.
    deduplicated = top_n_per_group(
        joined, ["doc_id"], [F.xxhash64(*joined.columns)], 1
    ).drop("row_rank")
    return deduplicated.coalesce(docs.sparkSession.sparkContext.defaultParallelism)


def number_in_groups(
    df: DataFrame,
    group_col: str,
    max_groups: int,
    sort_hash: Column,
    tiebreakers: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Add 0-based row numbers in each of up to ``max_groups`` groups, ordered by a 64-bit hash, then ``tiebreakers``.

    To avoid sorting a whole group in one task, the top bits of the hash split it into evenly sized buckets,
    and cumulative counts give each bucket's offset. The order does not depend on the number of buckets.
    """
    bucket_bits = (_BUCKETS_PER_TASK * get_parallelism(df.sparkSession)).bit_length()
    bucketed = df.withColumn("_llm_draw", sort_hash).withColumn(
        "_llm_bucket", F.shiftright("_llm_draw", 64 - bucket_bits)
    )
    keys = [group_col, "_llm_bucket"]
    offset = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("_llm_bucket")
    ) - F.col("count")
    bucket_offsets = (
        bucketed.groupBy(*keys).count().select(*keys, offset.alias("_llm_first"))
    )
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy("_llm_draw", *tiebreakers)
    )
    ranked = join_broadcast_or_salted(
        bucketed.withColumn("_llm_rank", rank),
        bucket_offsets,
        keys,
        "inner",
        max_groups << bucket_bits,
    )
    numbered = ranked.withColumn(
        output_col, F.col("_llm_first") + F.col("_llm_rank") - 1
    )
    return numbered.drop("_llm_draw", "_llm_bucket", "_llm_rank", "_llm_first")
