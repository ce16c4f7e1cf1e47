"""Detect schema drift by inferring the keys and value types of the topic's messages.

A single regex pass normalizes each message to an outline, which masks values but preserves their
types. Most messages share a few outlines, so only the distinct outlines are shuffled and parsed.

Spark can parse any JSON object as a map of strings. That loses the difference between ``"1"`` and
``1``, so every string is first prefixed with a marker. A value's type can then be inferred from its
first character, or for a number from its format. The rare outlines that could exceed the key length
or nesting limits of Spark's parser fall back to Python's parser.
"""

import json
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.times import event_date
from tripstrata.operators.columns import with_computed_once
from tripstrata.operators.events import decode_payload
from tripstrata.operators.joins import join_lookup
from tripstrata.schemas import EVENT_COLUMNS
from tripstrata.sources.workspace import checkpoint_df

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ABSENT = "absent"

_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+)"'
# Matches a well-formed string value, any other string, or the digits of a number without a leading zero.
_CONTENT_PATTERN = (
    r'(?s)(?<open>")(?:(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+(?<close>")(?!\s*+:)'
    r'|(?<kept>(?:[^"\\]++|\\.)*+"?))'
    r"|[1-9]\d*+|0(?:(?<=[.eE+]0|[eE]-0)\d*+|(?!\d))"
)
# JSON type by the first character of a value; "s" is the string marker.
_JSON_TYPE_BY_PREFIX = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}
# Spellings of infinity that Spark's parser accepts besides Infinity and -Infinity.
_NONSTANDARD_INFINITY_PATTERN = r"INF|\+I"

# Spark's JSON parser limits: maximum nesting depth and maximum key length in characters.
_DEEPEST, _LONGEST_KEY = 1000, 50_000
_JSON_TOKEN_PATTERN = re.compile(r'(?s)"(?:[^"\\]++|\\.)*+"?|[][{}]|[^][{}"]++')
_JSON_TYPE_BY_PYTHON_TYPE = {
    type(None): "null",
    bool: "boolean",
    str: "string",
    list: "array",
    dict: "object",
    int: "integer",
    float: "decimal",
}


def _json_type(value: Column) -> Column:
    json_type = F.when(value.isNull(), "null")
    for prefix, type_name in _JSON_TYPE_BY_PREFIX.items():
        json_type = json_type.when(value.startswith(prefix), type_name)
    return json_type.when(value.rlike(r"^-?\d+\z"), "integer").otherwise("decimal")


def outline(text: Column) -> Column:
    """Mask digits and string values with 1 and prefix each key with 1, without changing JSON validity."""
    return F.regexp_replace(text, _CONTENT_PATTERN, "${open}1${close}${kept}")


def with_json_fields(shapes: DataFrame) -> DataFrame:
    """Keep rows whose ``outline`` is one complete JSON object and add its top-level ``names`` and ``types``.

    Both arrays are in source order and include duplicate keys. Unquoted NaN and Infinity count as numbers.
    The object is parsed inside a wrapper that ends in an unmarked sentinel key, to detect trailing content.
    """
    text = F.col("outline")
    wrapped = F.concat(
        F.lit('{"items":['),
        F.regexp_replace(text, _JSON_STRING_PATTERN, '"s$1"'),
        F.lit(',{"end":null}]}'),
    )
    options = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "broken"}
    has_nonstandard_inf = text.rlike(_NONSTANDARD_INFINITY_PATTERN) & F.regexp_replace(
        text, _JSON_STRING_PATTERN, ""
    ).rlike(_NONSTANDARD_INFINITY_PATTERN)
    parsed = F.from_json(
        F.when(~has_nonstandard_inf, wrapped),
        "items array<map<string, string>>, broken string",
        options,
    )
    objects = with_computed_once(shapes, "parsed", parsed).filter(
        "parsed.broken IS NULL AND size(parsed.items) = 2"
        " AND get(parsed.items, 0) IS NOT NULL AND map_contains_key(get(parsed.items, 1), 'end')"
    )
    fields = F.get("parsed.items", 0)
    return objects.withColumns(
        {
            "names": F.transform(
                F.map_keys(fields), lambda key: F.substr(key, F.lit(3))
            ),
            "types": F.transform(F.map_values(fields), _json_type),
        }
    ).drop("parsed")


def _parse_top_level(text: str) -> dict:
    """Parse a JSON object without recursion, validating and emptying nested containers innermost first."""
    stack = [[]]
    for token in _JSON_TOKEN_PATTERN.findall(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 2:
            nested = json.loads("".join(stack.pop()))
            stack[-1].append("[]" if isinstance(nested, list) else "{}")
    if len(stack) != 2 or stack[1][0] != "{":
        raise ValueError("This is not one whole object.")
    return json.loads("".join(stack[0] + stack[1]))


def _parse_oversize_fields(
    shapes: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract the same fields as ``with_json_fields`` in Python, for outlines of any size."""
    for shape in (
        batch.slice(row, 1) for batch in shapes for row in range(batch.num_rows)
    ):
        try:
            fields = _parse_top_level(shape["outline"][0].as_py())
        except ValueError:
            continue
        names = [key[1:].encode(errors="replace") for key in fields]
        names_and_types = pa.array(
            [
                names,
                [_JSON_TYPE_BY_PYTHON_TYPE[type(value)] for value in fields.values()],
            ],
            pa.list_(pa.string()),
        )
        yield shape.append_column("names", names_and_types.take([0])).append_column(
            "types", names_and_types.take([1])
        )


def _with_json_fields_any_size(shapes: DataFrame) -> DataFrame:
    length = F.length("outline")
    open_bracket_count = length - F.length(F.translate("outline", "[{", ""))
    is_oversize = (length > _LONGEST_KEY // 2) | (open_bracket_count > _DEEPEST // 2)
    parsed = with_json_fields(shapes.filter(~is_oversize))
    oversize = shapes.filter(is_oversize)
    if oversize.isEmpty():
        return parsed
    return parsed.union(
        oversize.mapInArrow(_parse_oversize_fields, parsed.schema.toNullable())
    )


def topic_schema_drift(messages: DataFrame) -> DataFrame:
    """Count messages per UTC arrival date, field and JSON type, flagging field/type pairs first seen that day.

    Only UTF-8 JSON objects are counted. A duplicate key counts once, using its last value, and a missing
    event field is reported as ``ABSENT``.
    """
    expected_names = F.lit(list(EVENT_COLUMNS))
    field_keys = ["field_name", "json_type"]
    by_outline = messages.groupBy(
        event_date("broker_time").alias("broker_date"),
        outline(decode_payload()).alias("outline"),
    )
    shapes = _with_json_fields_any_size(checkpoint_df(by_outline.count()))
    missing_names = F.array_except(expected_names, "names")
    missing_types = F.array_repeat(F.lit(ABSENT), F.size(missing_names))
    shapes = shapes.withColumns(
        {
            "names": F.concat("names", missing_names),
            "types": F.concat("types", missing_types),
        }
    )
    # Deduplicate keys: sort by name and position, then keep the last occurrence of each name.
    sorted_fields_sql = "sort_array(transform(names, (name, at) -> struct(name AS field_name, at, types[at] AS json_type)))"
    deduplicated_fields_sql = "filter(fields, (field, at) -> NOT field.field_name <=> get(fields, at + 1).field_name)"
    shapes = with_computed_once(shapes, "fields", F.expr(sorted_fields_sql))
    fields = shapes.selectExpr(
        "broker_date", "count", f"inline({deduplicated_fields_sql})"
    )
    counts = checkpoint_df(
        fields.groupBy("broker_date", *field_keys).agg(
            F.sum("count").alias("message_count")
        )
    )

    # Every message has exactly one type per event field, so one field's counts sum to the daily total.
    daily_totals = counts.filter(F.col("field_name") == EVENT_COLUMNS[0]).groupBy(
        "broker_date"
    )
    daily_totals = daily_totals.agg(F.sum("message_count").alias("messages"))
    return join_lookup(
        counts, daily_totals, ["broker_date"], "inner", daily_totals.count()
    ).select(
        "broker_date",
        *field_keys,
        "message_count",
        (F.col("message_count") / F.col("messages")).alias("message_share"),
        F.col("field_name").isin(*EVENT_COLUMNS).alias("in_schema"),
        (
            F.col("broker_date")
            == F.min("broker_date").over(Window.partitionBy(*field_keys))
        ).alias("is_new"),
    )
