"""Serialize events to JSON messages and parse messages into bronze rows."""

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, TimestampNTZType

from tripstrata.functions.numbers import nan_to_null
from tripstrata.functions.times import (
    event_date,
    from_utc_ntz,
    parse_event_time,
    time_text,
)
from tripstrata.schemas import BRONZE, EVENT, EVENT_COLUMNS

_DOUBLE_FIELDS = [
    field.name for field in EVENT if isinstance(field.dataType, DoubleType)
]
# Random, so a producer cannot spoof the end of the wrapper around its payload.
_WRAPPER_SENTINEL = uuid.uuid4().hex


def _event_timestamp(events: DataFrame) -> Column:
    """Return ``event_time`` as a timestamp, given a timestamp, a UTC TIMESTAMP_NTZ or a string."""
    data_type = events.schema["event_time"].dataType
    if isinstance(data_type, StringType):
        return parse_event_time("event_time")
    return (
        from_utc_ntz("event_time")
        if isinstance(data_type, TimestampNTZType)
        else F.col("event_time")
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event to a ``payload``: a UTF-8 JSON object with all ten keys.

    A string ``event_time`` is passed through without validation. JSON has neither NaN nor infinity, and
    a quoted number would be a type mismatch, so NaN is encoded as null and infinity as ``1e999``.
    """
    if not isinstance(events.schema["event_time"].dataType, StringType):
        events = events.withColumn("event_time", time_text(_event_timestamp(events)))
    events = events.withColumns({name: nan_to_null(name) for name in _DOUBLE_FIELDS})
    json = F.to_json(F.struct(*EVENT_COLUMNS), {"ignoreNullFields": "false"})
    json = F.regexp_replace(
        json,
        f'(?<key>"(?:{"|".join(_DOUBLE_FIELDS)})":)"(?<sign>-?)Infinity"',
        "${key}${sign}1e999",
    )
    return events.select(json.cast("binary").alias("payload"))


def decode_payload(payload: Column | str = "payload") -> Column:
    """Decode the payload to a string, returning null if it is null or invalid UTF-8."""
    return F.try_validate_utf8(payload)


def with_event(messages: DataFrame) -> DataFrame:
    """Add the struct ``event``, which is null unless the payload is one complete JSON object.

    On its own, ``from_json`` ignores trailing content and cannot distinguish a malformed payload
    from ``{}``. Parsing the payload as the first item of a two-item array solves both problems.

    It also parses ``"NaN"`` as a number and accepts any JSON value for a string field. Quoted values of
    these fields are therefore prefixed with U+0001, which invalidates quoted numbers and marks real strings.
    """
    quoted_value_pattern = f'"(?:vehicle_id|{"|".join(_DOUBLE_FIELDS)})"\\s*:\\s*"'
    marked = F.regexp_replace(decode_payload(), quoted_value_pattern, r"$0\\u0001")
    wrapped = F.concat(
        F.lit("["), marked, F.lit(f',{{"event_time":"{_WRAPPER_SENTINEL}"}}]')
    )
    items = F.from_json(wrapped, ArrayType(EVENT), {"allowSingleQuotes": "false"})
    is_complete = f"size(event) = 2 AND event[1].event_time = '{_WRAPPER_SENTINEL}'"
    return messages.withColumn("event", items).withColumn(
        "event", F.expr(f"IF({is_complete}, event[0], NULL)")
    )


def parse_events(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each message into the ten event fields, passing through the columns in ``keep``.

    A malformed payload yields a row of nulls; a missing or mistyped value nulls only that field.
    The vehicle id may be a string or a number.
    """
    raw_id = F.col("event.vehicle_id")
    vehicle_id = F.when(raw_id.startswith("\x01"), F.substr(raw_id, F.lit(2))).when(
        ~raw_id.rlike(r"^(?:[\[{]|true$|false$)"), raw_id
    )
    fields = (f"event.{name}" for name in EVENT_COLUMNS[1:])
    return with_event(messages).select(vehicle_id.alias("vehicle_id"), *fields, *keep)


def stamp_ingestion_time(events: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Add the processing time as ``ingestion_time``: one value per query or streaming micro-batch."""
    now = F.current_timestamp() if clock is None else F.lit(clock)
    return events.withColumn("ingestion_time", now)


def to_bronze(
    events: DataFrame, clock: datetime | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert events to the twelve-column bronze schema, with a parsed timestamp, date and ingestion time."""
    timestamped = events.withColumn("event_time", _event_timestamp(events)).withColumn(
        "event_date", event_date()
    )
    return stamp_ingestion_time(timestamped, clock).select(*BRONZE.names, *keep)
