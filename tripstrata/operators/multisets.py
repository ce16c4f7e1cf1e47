"""Multiset operations for tables without a key, where only each row's multiplicity matters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.settings import MIN_SLICE_ROWS, get_parallelism


def subtract_rows(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Remove one matching row from ``df`` per row of ``other_df``. Null equals null, and NaN equals NaN.

    Unlike ``exceptAll``, this distributes the remaining copies of a heavily duplicated row across tasks.
    """
    spark, columns = df.sparkSession, df.columns
    chunk_size = MIN_SLICE_ROWS.get(spark)
    signed_df = df.withColumn("_copies", F.lit(1)).union(
        other_df.select(*columns, F.lit(-1))
    )
    remaining_counts = (
        signed_df.groupBy(*columns)
        .agg(F.sum("_copies").alias("_copies"))
        .filter("_copies > 0")
    )
    chunks = remaining_counts.withColumn(
        "_first", F.expr(f"explode(sequence(1L, _copies, {chunk_size}L))")
    )
    repartitioned_df = chunks.repartition(get_parallelism(spark), *columns, "_first")
    return repartitioned_df.selectExpr(
        *columns,
        f"explode(sequence(_first, least(_first + {chunk_size - 1}, _copies)))",
    ).select(*columns)
