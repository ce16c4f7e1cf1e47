"""Expressions for doubles that may be null, NaN or infinite."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java parses "5d", "5f" and "0x1p3" as numbers, but they are not intended as numeric values in CSV input.
_JAVA_ONLY_NUMBER = r"^[\s\d.eE+-]*+[dDfFxX]"


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check finiteness with a range predicate that supports pushdown. NaN fails as Spark sorts it above infinity."""
    return as_column(value).between(-sys.float_info.max, sys.float_info.max)


def is_positive(value: Column | str) -> Column:
    """Return whether the value is finite and greater than zero."""
    value = as_column(value)
    return (value > 0) & (value <= sys.float_info.max)


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def positive_or_null(value: Column | str) -> Column:
    """Return the value if it is finite and greater than zero, otherwise null."""
    return F.when(is_positive(value), as_column(value))


def nan_to_null(value: Column | str) -> Column:
    return F.nanvl(value, F.lit(None).cast("double"))


def parse_double(text: Column | str) -> Column:
    """Parse a string as a double, ignoring surrounding whitespace. Return null for NaN or invalid input."""
    text = as_column(text)
    return F.when(~text.rlike(_JAVA_ONLY_NUMBER), nan_to_null(text.try_cast("double")))


def total(value: Column | str) -> Column:
    """Sum the values, returning 0.0 for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0.0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``. Null becomes ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
