"""Date and time arithmetic in UTC.

Calculations use epoch microseconds, so results do not depend on the session time zone.
"""

from collections.abc import Iterable
from datetime import UTC, date, datetime, time
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstrata.functions.numbers import as_column

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATE = r"\d{4}-\d\d-\d\d"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_DATETIME_SECONDS_PATTERN = rf"{_DATE}[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
_DATETIME_MINUTES_PATTERN = rf"^({_DATE}[ T]\d\d:\d\d)({_OFFSET}?)\z"


def midnight(day: date) -> datetime:
    return datetime.combine(day, time.min, UTC)


def period_number(micros: Column, period_micros: int) -> Column:
    """Return the index of the period of length ``period_micros`` containing ``micros``, counted from the epoch."""
    size = F.lit(period_micros)
    return F.call_function("div", micros - F.pmod(micros, size), size)


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    """Truncate a timestamp to the start of its period of length ``period_micros``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(period_micros)))


def epoch_day(timestamp: Column | str = "event_time") -> Column:
    """Return the UTC date as epoch days. Faulty clocks can report dates before year 1, Python's minimum."""
    return period_number(F.unix_micros(timestamp), DAY).cast("int")


def covering_ranges(
    values: Iterable[int], max_ranges: int = 24
) -> list[tuple[int, int]]:
    """Return at most ``max_ranges`` inclusive ranges covering ``values``, split at the widest gaps."""
    ordered = sorted(set(values))
    gap_indexes = [i for i in range(1, len(ordered)) if ordered[i] - ordered[i - 1] > 1]
    boundaries = [
        0,
        *sorted(
            sorted(gap_indexes, key=lambda i: ordered[i - 1] - ordered[i])[
                : max_ranges - 1
            ]
        ),
        len(ordered),
    ]
    return [
        (ordered[start], ordered[stop - 1])
        for start, stop in pairwise(boundaries)
        if stop
    ]


def is_in_periods(
    periods: Iterable[int], period_micros: int, timestamp: str = "event_time"
) -> Column:
    """Return whether a timestamp falls in any of the indexed periods of length ``period_micros``.

    A few range predicates are pushed down to the scan, and an IN filter keeps the result exact for sparse periods.
    """
    periods = sorted(set(periods))
    if not periods:
        return F.lit(False)
    range_predicates = (
        f"{timestamp} >= timestamp_micros({first * period_micros}) AND {timestamp} < timestamp_micros({(last + 1) * period_micros})"
        for first, last in covering_ranges(periods)
    )
    start_literals = ", ".join(f"{period * period_micros}L" for period in periods)
    start_sql = (
        f"unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {period_micros}L)"
    )
    return F.expr(
        f"({' OR '.join(range_predicates)}) AND {start_sql} IN ({start_literals})"
    )


def is_on_days(days: Iterable[int], timestamp: str = "event_time") -> Column:
    """Return whether a timestamp falls on any of the given epoch days."""
    return is_in_periods(days, DAY, timestamp)


def event_date(timestamp: Column | str = "event_time") -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(epoch_day(timestamp))


def event_hour(timestamp: Column | str = "event_time") -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return (F.pmod(F.unix_micros(timestamp), F.lit(DAY)) / HOUR).cast("int")


def is_weekend(timestamp: Column | str = "event_time") -> Column:
    return F.weekday(event_date(timestamp)) >= 5


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / SECOND


def parse_event_time(text: Column | str) -> Column:
    """Parse an ISO date or datetime as a timestamp, defaulting to UTC. Return null for invalid input.

    A plain cast would also accept a bare year or a time of day, so the format is validated first.
    """
    text = as_column(text)
    text_with_offset = (
        F.when(
            text.rlike(rf"^{_DATETIME_SECONDS_PATTERN}\z"), F.concat(text, F.lit("Z"))
        )
        .when(text.rlike(rf"^{_DATETIME_SECONDS_PATTERN}{_OFFSET}\z"), text)
        .when(text.rlike(rf"^{_DATE}\z"), F.concat(text, F.lit("T00:00:00Z")))
        .when(
            text.rlike(_DATETIME_MINUTES_PATTERN),
            F.regexp_replace(
                F.regexp_replace(text, _DATETIME_MINUTES_PATTERN, "$1:00$2"),
                r"^.{19}$",
                "$0Z",
            ),
        )
    )
    return text_with_offset.try_cast("timestamp")


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    epoch = F.expr("timestamp_ntz '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def from_utc_ntz(timestamp_ntz: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to a timestamp, interpreting it as UTC."""
    return F.concat(as_column(timestamp_ntz).cast("string"), F.lit("Z")).cast(
        "timestamp"
    )


def time_text(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, appending six-digit microseconds if nonzero."""
    text = to_utc_ntz(timestamp).cast("string")
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)
