"""JSON message bodies: one UTF-8 object each, in which a bare NaN counts as a number.

On its own ``from_json`` ignores whatever follows an object, takes a quoted "NaN" for a number, respells numbers
that it reads as text, and flags a value of the wrong kind just as it flags a cut-off message. So a body is parsed
inside a frame, whose closing key the parser reaches only if the body is whole. Where kinds or spellings matter,
numbers and booleans are first put in quotes between two marks, which keeps 5 apart from "5" and 1.50 from 1.5.

The ``parse_*`` functions return such a frame; ``content`` takes the object out of it.
"""

import re
import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tillvoice.schemas import BOOLEAN, STRING, build_schema

_QUOTED_MARKER = ":"
# No sender can know this name or the marks, so no body can close the frame or pass a string for a number.
_SENTINEL_KEY = f"end_{secrets.token_hex(8)}"
_STRING_BODY_PATTERN = r'(?:[^"\\]+|\\.)*+'
_OPEN = f"<{secrets.token_hex(6)}"
_CLOSE = f"{secrets.token_hex(6)}>"
_LITERAL_PATTERN = (
    r"NaN|true|false|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
)
# The search stops at anything that is neither a string nor a literal in a value's place. That body is malformed.
_NEXT_LITERAL_PATTERN = rf'\G((?:[^"0-9Ntf-]++|"{_STRING_BODY_PATTERN}")*+)({_LITERAL_PATTERN})(?=\s*[,\]}}])'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def encode_fields(names: Sequence[str]) -> Column:
    """The named columns as one JSON object in UTF-8; null columns keep their key."""
    return F.to_json(F.struct(*names), {"ignoreNullFields": "false"}).cast("binary")


def parse_with_schema(body: Column, schema: StructType) -> Column:
    """The quick way for a faultless body.

    One NaN or value of the wrong kind leaves it without content, and so does a value that it might respell: a
    fraction, an exponent, a negative zero, an array or an object under a text key, or under any key with an escape.
    """
    text_keys = [re.escape(field.name) for field in schema if field.dataType == STRING]
    key = "|".join([*text_keys, rf"\\u.{{4,{max(map(len, schema.names)) + 4}}}"])
    text = body.cast("string")
    at_risk = text.rlike(rf'"(?=\s*+:\s*+(?:[\[{{]|-0|-?[0-9]++[.eE]))(?<=(?:{key})")')
    return F.when(~at_risk, _parse_with_sentinel(body, text, schema))


def parse_as_strings(body: Column, keys: Sequence[str]) -> Column:
    """The keys' values, whatever their kind, for ``as_sent`` and ``unquoted``. Only a malformed body has none."""
    return _parse_with_sentinel(
        body,
        _mark_literals(body.cast("string")),
        build_schema(**dict.fromkeys(keys, STRING)),
    )


def parse_as_marked_map(body: Column) -> Column:
    """A map of all keys' values, for ``value_kind`` and ``unquoted``."""
    # The colon before a string value is copied into the string, and so becomes its mark.
    marked = F.regexp_replace(
        body.cast("string"),
        rf'(:?+)(?:(?<=:)\s++)?+"({_STRING_BODY_PATTERN}"?)',
        '$1"$1$2',
    )
    return _parse_with_sentinel(body, _mark_literals(marked), MapType(STRING, STRING))


def content(frame: Column) -> Column:
    """The parsed object, or null unless the body was exactly one object and parsed without error."""
    whole = (
        frame[_SENTINEL_KEY] & frame["error"].isNull() & (F.size(frame["bodies"]) == 1)
    )
    return F.when(whole, F.get(frame["bodies"], 0))


def deduplicate_map_keys(fields: Column) -> Column:
    """A parsed map without the entries whose key occurs again further on."""
    keys, size = F.map_keys(fields), F.size(fields)

    def is_last(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, size), entry["key"])

    thinned = F.map_from_entries(F.filter(F.map_entries(fields), is_last))
    return F.when(F.size(F.array_distinct(keys)) == size, fields).otherwise(thinned)


def as_sent(marked: Column) -> Column:
    """A string's own text, or the JSON text of any other value, with every number spelled as it was sent."""
    return F.when(
        marked.contains(_OPEN), F.regexp_replace(marked, f'"?{_OPEN}|{_CLOSE}"?', "")
    ).otherwise(marked)


def cast_unquoted_value(marked: Column, kind: DataType) -> Column:
    """A marked value as a number or boolean; null if it was quoted, of another kind or out of range."""
    literal = "true|false" if kind == BOOLEAN else ".*"
    return F.regexp_extract(marked, rf"\A{_OPEN}({literal}){_CLOSE}", 1).try_cast(kind)


def value_kind(marked: Column) -> Column:
    """The JSON kind of a marked value."""
    return (
        F.when(marked.isNull(), "null")
        .when(marked.startswith(_QUOTED_MARKER), "string")
        .when(marked.startswith("{"), "object")
        .when(marked.startswith("["), "array")
        .when(marked.isin(f"{_OPEN}true{_CLOSE}", f"{_OPEN}false{_CLOSE}"), "boolean")
        .otherwise("number")
    )


def _mark_literals(text: Column) -> Column:
    return F.regexp_replace(text, _NEXT_LITERAL_PATTERN, f'$1"{_OPEN}$2\\{_CLOSE}"')


def _parse_with_sentinel(body: Column, text: Column, shape: DataType) -> Column:
    framed = F.concat(F.lit('{"bodies":['), text, F.lit(f'],"{_SENTINEL_KEY}":true}}'))
    frame = build_schema(
        bodies=ArrayType(shape), error=STRING, **{_SENTINEL_KEY: BOOLEAN}
    )
    return F.when(
        F.is_valid_utf8(body.cast("string")),
        F.from_json(framed, frame, _STRICT_JSON_OPTIONS),
    )
