"""Vehicle ID normalization and matching. Uses a UDF because Spark has no built-in Unicode normalization."""

import sys
import unicodedata
from collections.abc import Iterable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The code points with Unicode's White_Space property.
_WHITE_SPACE = dict.fromkeys(
    [
        *range(0x09, 0x0E),
        0x20,
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    ]
)


def plain_spelling(vehicle_id: str) -> str:
    """Normalize an ID by removing all whitespace, lowercasing it and applying Unicode NFC."""
    return unicodedata.normalize("NFC", vehicle_id.translate(_WHITE_SPACE).lower())


def matches_normalized_id(
    vehicle_ids: Iterable[str], column: str = "vehicle_id"
) -> Column:
    """Return whether a column matches any of ``vehicle_ids`` after normalization, or false for null.

    This runs as a Python UDF, so apply it to distinct IDs rather than to a whole table.
    """
    normalized_ids = set(map(plain_spelling, vehicle_ids))

    def match_batch(ids: pa.Array) -> pa.Array:
        encoded = ids.dictionary_encode()
        matches = [
            plain_spelling(raw_id.decode(errors="replace")) in normalized_ids
            for raw_id in encoded.dictionary.to_pylist()
        ]
        return pa.array(matches, pa.bool_()).take(encoded.indices).fill_null(False)

    return F.arrow_udf(match_batch, "boolean")(F.col(column).cast("binary"))
