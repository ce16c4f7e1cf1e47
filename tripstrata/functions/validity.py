"""Validation rules that events must pass to be loaded into the silver layer."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rules are keyed by column name. NaN sorts above every number, so it fails the range checks.
VALIDATION_RULES = {
    "vehicle_id": "vehicle_id IS NOT NULL",
    "event_time": "event_time IS NOT NULL",
    "latitude": "latitude >= -90 AND latitude <= 90",
    "longitude": "longitude >= -180 AND longitude <= 180",
}


def passes(*columns: str) -> Column:
    """Return whether a row passes the rules for the given columns, or all rules if none are given.

    A null coordinate yields null rather than false; a filter drops the row either way.
    """
    return F.expr(
        " AND ".join(VALIDATION_RULES[name] for name in columns or VALIDATION_RULES)
    )


def failed_rules() -> Column:
    """Return the comma-separated names of columns that fail validation, or an empty string for a valid event."""
    return F.concat_ws(
        ",",
        *(
            F.expr(f"IF({rule}, NULL, '{name}')")
            for name, rule in VALIDATION_RULES.items()
        ),
    )
