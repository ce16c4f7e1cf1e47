"""The schema drift report matches the keys and types found by Python's JSON parser."""

import json
import random
from collections import Counter

from tests.rows import at, make_df, values
from tripstrata import schemas
from tripstrata.operators.drift import topic_schema_drift

# Synthetic payloads, many of them deliberately malformed.
PAYLOADS = [
    rb'{"a": 1, "b": 1.0, "c": 1e3, "d": -0, "e": 123456789012345678901234567890, "f": 1E999, "g": "1"}',
    rb'{"speed": NaN, "b": Infinity, "c": -Infinity, "d": "NaN", "e": "+INF", "f": "true", "g": "{", "h": ""}',
    rb'{"a": 1, "\u0061": "last", "A": null, "a ": [], "": {}, "speed": 1, "speed": null, "speed": false}',
    rb'{"a\"b": {"speed": 1, "x": ["}", {"y": "\\"}]}, "c\\": true, "\ud83d\ude42\n": 0.0, "end": null}',
    '\n{"é": 1, "e\u0301": 2}\t '.encode(),
    b'{"long": "' + b'\\"x' * 30_000 + b'"}',
    *(
        b'{"7": 0.05, "70": -0e-07, "07" : 1.0E+00}',
        b'{"a": 00}',
        b'{"a": -01}',
        b'{"a": "\\u12"}',
        b'{"a": "1" "2"}',
    ),
    *(
        b"{}",
        b"",
        b"null",
        b"[{}]",
        b'"{}"',
        b"7",
        b"\xef\xbb\xbf{}",
        b'{"a": "\xff"}',
        None,
    ),
    *(
        b'{"a": 1} x',
        b'{"a": 1}{"b": 2}',
        b'{"a": 1},{"end": null}',
        b'{"a": 1},{"end": null}]}',
        b'{"a": 1}]',
    ),
    *(
        b'{"a": 1,}',
        b"{'a': 1}",
        b"{a: 1}",
        b'{"a": 01}',
        b'{"a": 1.}',
        b'{"a": +1}',
        b'{"a": nan}',
        b'{"a": -NaN}',
    ),
    *(b'{"a": +INF}', b'{"a": [-INF]}', b'{"a": +Infinity}'),
    *(b'{"a": "\\x", "b": 1}', b'{"a": "\n"}', b'{"a": [1,], "b": 1}'),
]
JSON_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    str: "string",
    list: "array",
    dict: "object",
}
JSON_TYPE_NAMES |= {int: "integer", float: "decimal"}


def reference_report(messages: list[tuple]) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for _, _, arrival_time, payload in messages:
        try:
            fields = json.loads(payload.decode()).items()
        except (ValueError, AttributeError):
            continue
        field_types = dict.fromkeys(schemas.EVENT_COLUMNS, "absent") | {
            name: JSON_TYPE_NAMES[type(value)] for name, value in fields
        }
        counts.update((arrival_time.date(), *field) for field in field_types.items())
        totals[arrival_time.date()] += 1
    first_seen = {
        (name, json_type): day for day, name, json_type in sorted(counts, reverse=True)
    }
    return sorted(
        (
            day,
            name,
            json_type,
            count,
            count / totals[day],
            name in schemas.EVENT_COLUMNS,
            first_seen[name, json_type] == day,
        )
        for (day, name, json_type), count in counts.items()
    )


def test_edge_case_and_fuzzed_payloads(spark, either_scale):
    rng, fuzzed = random.Random(1), []
    for payload in PAYLOADS[:3] * 500:
        position = rng.randrange(len(payload))
        noise = bytes(rng.choices(b'"\\{}[],:1.e- ', k=rng.randrange(3)))
        fuzzed.append(payload[:position] + noise + payload[position + 1 :])
    payloads = PAYLOADS * 2 + fuzzed
    messages = [
        (n, 0, at(hours=rng.choice([1, 23, 25, 99])), payload)
        for n, payload in enumerate(payloads)
    ]
    assert values(
        topic_schema_drift(make_df(spark, schemas.MESSAGE, messages))
    ) == reference_report(messages)


def test_report_is_empty_for_topic_without_json_objects(spark):
    assert topic_schema_drift(
        make_df(spark, schemas.MESSAGE, [(0, 0, at(), b"text")])
    ).isEmpty()


def test_long_keys_and_deeply_nested_values(spark):
    # Synthetic payloads; the last five are deliberately not valid JSON objects.
    long_key = b"k\\u00e9" * 30_000
    nested = b'[{"x": ' * 700 + b'"]"' + b"}]" * 700
    payloads = [
        b'{"speed": 1}',
        b'{"%s": 1, "speed": NaN, "%s": "last", "a": -0, "b": 0.0, "c": null, "d": true}'
        % (long_key, long_key),
        b'{"outer": {"%s": 1}}' % long_key,
        b' {"deep": %s, "again": {"y": %s}, "after": 7} ' % (nested, nested),
        b'{"deep": %s}' % nested.replace(b'"]"', b"01"),
        b'{"deep": %s}' % nested[:-1],
        b'{"deep": %s} {}' % nested,
        b'{"%s": +Infinity}' % long_key,
        nested,
    ]
    messages = [
        (n, 0, at(hours=13 * n), payload) for n, payload in enumerate(payloads * 2)
    ]
    assert values(
        topic_schema_drift(make_df(spark, schemas.MESSAGE, messages))
    ) == reference_report(messages)


def test_nesting_beyond_recursion_limit(spark):
    nested_df = make_df(
        spark,
        schemas.MESSAGE,
        [(0, 0, at(), b'{"a": ' + b"[" * 100_000 + b"]" * 100_000 + b"}")],
    )
    assert values(topic_schema_drift(nested_df)) == reference_report(
        [(0, 0, at(), b'{"a": []}')]
    )
