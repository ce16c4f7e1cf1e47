"""Ranking and row numbering without a single-partition sort of the whole table."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.settings import get_parallelism
from tripstrata.sources.workspace import checkpoint_df

# monotonically_increasing_id stores the row index in this many low bits and the partition id above them.
_ROW_BITS = 33


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows with their ``row_rank``. Each task emits only its local top rows."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.withColumn("row_rank", F.row_number().over(Window.orderBy(*order_by)))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group with their ``row_rank``.

    Spark prunes each group before the shuffle as long as the limit is within its window group limit
    threshold. Above that, a preliminary ranking over salted keys has the same effect.
    """

    def rank_and_limit(
        candidates: DataFrame, partition_by: Sequence[Column | str]
    ) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
        return candidates.withColumn("row_rank", rank).filter(
            F.col("row_rank") <= limit
        )

    spark = df.sparkSession
    if limit > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(F.hash(*df.columns), F.lit(get_parallelism(spark)))
        df = rank_and_limit(df, [*keys, salt])
    return rank_and_limit(df, keys)


def number_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a global, consecutive ``row_rank`` starting at 1.

    The sort range-partitions the rows, so the sort key should be unique to avoid skew from ties.
    Only the partition sizes are needed to number rows across partitions.
    """
    indexed_df = df.orderBy(*order_by).withColumn(
        "_place", F.monotonically_increasing_id()
    )
    return _number_rows_by_block(
        indexed_df.withColumn("_block", F.shiftright("_place", _ROW_BITS))
    )


def number_in_file_order(df: DataFrame) -> DataFrame:
    """Add a ``row_rank`` ordered by file name, then position in the file. The scan must not split files."""
    return _number_rows_by_block(
        df.withColumns(
            {
                "_place": F.monotonically_increasing_id(),
                "_block": F.col("_metadata.file_name"),
            }
        )
    )


def _number_rows_by_block(df: DataFrame) -> DataFrame:
    """Number rows in ``_block`` order. ``_place`` must be consecutive within each block.

    A block is a partition or a file, so the offset table is no larger than a job's task list.
    """
    df = checkpoint_df(df)
    block_stats = df.groupBy("_block").agg(F.min("_place"), F.count("*")).collect()
    block_ids, offsets, next_rank = [], [], 1
    for block_id, first_index, row_count in sorted(block_stats):
        block_ids.append(block_id)
        offsets.append(next_rank - first_index)
        next_rank += row_count
    offsets_df = df.sparkSession.createDataFrame(
        pa.table({"_block": block_ids, "_shift": offsets}),
        df.select("_block", F.col("_place").alias("_shift")).schema,
    )
    joined_df = df.join(F.broadcast(offsets_df), "_block")
    return joined_df.withColumn("row_rank", F.expr("_place + _shift")).drop(
        "_block", "_place", "_shift"
    )
