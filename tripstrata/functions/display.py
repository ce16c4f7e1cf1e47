"""Label and formatting expressions for the dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstrata.functions.numbers import as_column
from tripstrata.functions.times import time_text

# Placeholder labels for a missing district ("unassigned") and a missing timestamp.
UNASSIGNED_DISTRICT = "Chưa gán"
MISSING_TIME_LABEL = "N/A"


def district_label(name: Column | str, default: str = UNASSIGNED_DISTRICT) -> Column:
    """Return the name, or ``default`` if it is null or empty. Whitespace-only names are preserved."""
    name = as_column(name)
    return F.when(name != "", name).otherwise(default)


def format_decimals(value: Column | str, decimals: int) -> Column:
    """Format a number to exactly ``decimals`` places with half-even rounding, preserving nulls."""
    value = as_column(value)
    return F.when(
        value.isNotNull(), F.format_string(f"%.{decimals}f", F.bround(value, decimals))
    )


def time_label(timestamp: Column | str) -> Column:
    return F.coalesce(time_text(timestamp), F.lit(MISSING_TIME_LABEL))
