"""Helper for adding columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent downstream filters from re-evaluating it.

    Spark pushes predicates through a projection by inlining its expression, but not through a generator.
    """
    return df.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))
