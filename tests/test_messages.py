"""Tests for payload decoding and validation against Python's JSON parser. Malformed payloads are synthetic."""

import json
import math
from collections import Counter
from random import Random

import pytest

from tests.support import assert_rows_equal, message, rows_of, create_topic_df
from tillvoice.layers.bronze import decode
from tillvoice.reports.topics import find_invalid_messages, schema_drift
from tillvoice.schemas import DOUBLE, INT, LONG, SALES, STRING, build_schema

FIELDS = {"row_id": LONG, "order_id": STRING, "sales": DOUBLE, "quantity": INT}
FEED = SALES.evolve(drop=set(SALES.message_schema.names) - set(FIELDS))
JSON_TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
}

VALUES = [
    *(
        "1",
        "-7",
        "2.5",
        "3000000000",
        "99999999999999999999",
        "NaN",
        "null",
        "true",
        "[1]",
        '{"sales":"5"}',
        "{}",
    ),
    *(
        '"5"',
        '"NaN"',
        '"Infinity"',
        '""',
        '":"',
        '"a NaN"',
        '"{"',
        '"true"',
        r'"\""',
        r'"\\"',
        r'"\"sales\":\""',
    ),
    *(r'"\ud83d\ude00"', '"é"', '"],"'),
]
KEYS = [
    *(f'"{name}"' for name in FIELDS),
    '"Sales"',
    '"error"',
    '"closed"',
    '"NaN"',
    '""',
    r'"\u0073ales"',
    '"a:"',
]
FIXED_PAYLOADS = [
    *(
        None,
        b"",
        b"null",
        b"[]",
        b'[{"sales":1}]',
        b'{"sales":1}{"sales":2}',
        b'{"sales":1},{"sales":2}',
    ),
    *(
        b"{'sales':1}",
        b'{"sales":1,}',
        b'{"sales":Infinity}',
        b'{"sales":-NaN}',
        b"{NaN:1}",
        b'{"sales":01}',
    ),
    *(
        b'{"order_id":"\xe9"}',
        b'{"order_id":"a\nb"}',
        b'{"sales":1}],"closed":true}',
        b'\xef\xbb\xbf{"sales":1}',
    ),
]


def generate_payload(rng):
    def random_whitespace():
        return rng.choice(["", "", " ", "\n "])

    keys = rng.choices(KEYS, k=rng.randrange(4)) + rng.choice([[], KEYS[:4]])
    body = (
        "{"
        + ",".join(
            f"{random_whitespace()}{key}{random_whitespace()}:{random_whitespace()}{rng.choice(VALUES)}"
            for key in keys
        )
        + "}"
        + random_whitespace()
    )
    position = rng.randrange(len(body))
    return rng.choice(
        [body] * 6
        + [body[:position], body[:position] + rng.choice('",:}]') + body[position:]]
    ).encode()


def parse_json_object(body):
    def parse_nan_only(constant):
        return {"NaN": math.nan}[constant]

    try:
        fields = json.loads((body or b"").decode(), parse_constant=parse_nan_only)
    except (ValueError, KeyError):
        return None
    return fields if isinstance(fields, dict) else None


def coerce_value(value, data_type):
    if data_type == STRING:
        return (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=",:")
        )
    if data_type == DOUBLE:
        return float(value) if type(value) in (int, float) else None
    limit = 2**63 if data_type == LONG else 2**31
    return value if type(value) is int and -limit <= value < limit else None


def get_expected_error(body):
    fields = parse_json_object(body)
    if fields is None:
        return "not_object" if body else "no_value"
    if any(
        fields.get(name) is not None and coerce_value(fields[name], data_type) is None
        for name, data_type in FIELDS.items()
    ):
        return "wrong_type"
    return "missing_key" if FIELDS.keys() - fields.keys() else None


@pytest.fixture(scope="module")
def bodies():
    rng = Random(3)
    random_payloads = [generate_payload(rng) for _ in range(3000)]
    # Exclude unpaired surrogates, which cannot be encoded as UTF-8 for comparison.
    return FIXED_PAYLOADS + [
        body
        for body in random_payloads
        if body.count(rb"\ud") == 2 * body.count(rb"\ud83d\ude00")
    ]


@pytest.fixture(scope="module")
def messages(spark, bodies):
    return create_topic_df(
        spark, *(message(offset, body) for offset, body in enumerate(bodies))
    ).repartition(4)


def test_decode_matches_reference_parser(messages, bodies):
    expected = [
        (
            body,
            *(
                coerce_value((parse_json_object(body) or {}).get(name), data_type)
                for name, data_type in FIELDS.items()
            ),
        )
        for body in bodies
    ]
    assert_rows_equal(
        decode(messages, FEED, keep=["msg_value"]), expected, "msg_value", *FIELDS
    )


def test_invalid_messages_match_reference_parser(messages, bodies):
    expected = [
        (body, get_expected_error(body)) for body in bodies if get_expected_error(body)
    ]
    assert_rows_equal(
        find_invalid_messages(messages, FEED), expected, "msg_value", "reason"
    )


def test_schema_drift_matches_reference_parser(messages, bodies):
    field_type_counts = Counter(
        (key, JSON_TYPE_NAMES.get(type(value), "null"))
        for body in bodies
        for key, value in (parse_json_object(body) or {}).items()
    )
    expected = [
        (key, json_type, count, key in FIELDS)
        for (key, json_type), count in field_type_counts.items()
    ]
    assert_rows_equal(
        schema_drift(messages, FEED),
        expected,
        "field_name",
        "value_kind",
        "message_count",
        "declared",
    )


def test_long_value_is_not_truncated(spark):
    long_id = 'a"NaN\\' * 200_000
    messages_df = create_topic_df(
        spark, message(1, {"order_id": long_id, "sales": math.nan, "quantity": "1"})
    )
    assert rows_of(decode(messages_df, FEED), "order_id") == [(long_id,)]
    assert rows_of(find_invalid_messages(messages_df, FEED), "reason") == [
        ("wrong_type",)
    ]


def test_schema_evolution_adds_nested_field(spark):
    feed = FEED.evolve(add={"coupon": build_schema(code=STRING)})
    payloads = [{"coupon": {"code": "A"}}, {"coupon": {"code": "B"}, "sales": "n/a"}]
    messages_df = create_topic_df(
        spark, *(message(offset, body) for offset, body in enumerate(payloads))
    )
    assert rows_of(decode(messages_df, feed), "coupon.code") == [("A",), ("B",)]


def test_numeric_literals_in_string_fields_are_preserved_verbatim(spark):
    literals = [
        "12345678.0",
        "1e3",
        "1.50",
        "-0",
        "42",
        "1E400",
        "NaN",
        "[NaN]",
        '{"a":[1.10,"2.0",true]}',
    ]
    literals += ["1234567890123456789.0", "1234567890123456790.0"]
    templates = [
        '{"order_id":%s}',
        '{"order_id" : %s , "quantity":"x"}',
        '{"\\u006frder_id":%s}',
    ]
    cases = [
        (template % literal, literal) for template in templates for literal in literals
    ]
    messages_df = create_topic_df(
        spark, *(message(offset, body) for offset, (body, _) in enumerate(cases))
    )
    expected = [(offset, literal) for offset, (_, literal) in enumerate(cases)]
    assert_rows_equal(
        decode(messages_df, FEED, keep=["msg_offset"]),
        expected,
        "msg_offset",
        "order_id",
    )


def test_double_overflow_decodes_as_infinity_regardless_of_other_fields(spark):
    bodies = [
        f'{{"row_id":1,"order_id":"a","sales":1e400,"quantity":{quantity}}}'
        for quantity in ("1", "true")
    ]
    messages_df = create_topic_df(
        spark, *(message(offset, body) for offset, body in enumerate(bodies))
    )
    assert rows_of(decode(messages_df, FEED), "sales", "quantity") == [
        (math.inf, 1),
        (math.inf, None),
    ]
    assert rows_of(
        find_invalid_messages(messages_df, FEED), "msg_offset", "reason"
    ) == [(1, "wrong_type")]
