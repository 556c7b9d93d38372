"""Strict JSON payload parsing with Spark's built-in functions.

Fields are returned as *tokens*: the text of their value, prefixed with a space for strings. Devices nearly
always send a compact object of plain numbers, so a fast path extracts those tokens as substrings at a
third of the cost. Anything else falls back to ``from_json``.

On its own, ``from_json`` ignores trailing content after the first value, and a field read as a string no longer
shows whether it was quoted. Two preprocessing steps solve both problems in a single parse:

* A space is inserted after every opening quote. This never affects JSON validity, but every key and
  string value now starts with a space, so ``"21.5"`` stays distinct from ``21.5``.
* The payload is wrapped in a two-element array. The second element is a sentinel without that space,
  which no payload can spoof, so the array parses only if the payload is exactly one JSON value.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_extract,
    regexp_replace,
    struct,
    substr,
    substring,
    substring_index,
    timestamp_seconds,
    transform,
    try_validate_utf8,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_SIMPLE_FIELD_PATTERN = r'"[a-z]++":(?:-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?|null)'
_SIMPLE_OBJECT_PATTERN = (
    rf"\A\{{{_SIMPLE_FIELD_PATTERN}(?:,{_SIMPLE_FIELD_PATTERN}){{0,7}}+\}}\z"
)

# Matches hex: a zero magic byte, a four-byte schema id, and a varint length (up to five bytes, the last below 128).
_FRAME_HEADER_PATTERN = r"\A00.{8}(?:[89A-F].){0,4}[0-7]."

# Plausible range for sensor timestamps, in epoch seconds: 1970 to 2100.
MIN_EPOCH_SECONDS = 0
MAX_EPOCH_SECONDS = 4_102_444_800


def _parse_json(
    payload: Column, item_type: str, extract_fn: Callable[[Column], Column]
) -> Column:
    """Parse the payload as ``item_type`` and apply ``extract_fn``; null unless it is exactly one such JSON value."""
    is_string_type = item_type == "string"
    prefixed_payload = regexp_replace(payload, _STRING_PATTERN, '" $1')
    document = concat(
        lit('{"items":['),
        prefixed_payload,
        lit(',"end"]}' if is_string_type else ',{"end":"end"}]}'),
    )
    parsed = from_json(
        document, f"items array<{item_type}>, corrupt string", _STRICT_JSON_OPTIONS
    )

    def extract_if_valid(result: Column) -> Column:
        item = get(result["items"], 0)
        sentinel = get(result["items"], 1)
        return when(
            result["corrupt"].isNull()
            & ((sentinel if is_string_type else sentinel["end"]) == "end"),
            extract_fn(item),
        )

    # Bind the result to a lambda variable via a one-element array, so it is parsed once however often it is used.
    return transform(array(parsed), extract_if_valid)[0]


def parse_fields(payload: Column, field_names: Sequence[str]) -> Column:
    """Return a struct of the named top-level tokens, or null unless the payload is one well-formed JSON object.

    For duplicate keys, the last value is kept.
    """

    def extract_token(name: str) -> Column:
        after_key = substring_index(payload, f'"{name}":', -1)
        token = substring_index(substring_index(after_key, ",", 1), "}", 1)
        return when(payload.contains(f'"{name}":'), token).alias(name)

    def restore_field_names(item: Column) -> Column:
        return when(
            item.isNotNull(),
            struct(*[item[f" {name}"].alias(name) for name in field_names]),
        )

    fields_ddl = ", ".join(f"` {name}`: string" for name in field_names)
    fallback = _parse_json(
        payload, f"struct<{fields_ddl}, end: string>", restore_field_names
    )
    return when(
        payload.rlike(_SIMPLE_OBJECT_PATTERN), struct(*map(extract_token, field_names))
    ).otherwise(fallback)


def is_json(payload: Column) -> Column:
    """Check whether the payload is exactly one well-formed JSON value of any type. Never returns null."""
    return _parse_json(payload, "string", lambda _item: lit(True)).isNotNull()


def parse_entries(payload: Column) -> Column:
    """Return a JSON object's top-level ``(field, token)`` pairs in order, including duplicate keys; otherwise null."""

    def strip_key_prefix(entry: Column) -> Column:
        return struct(
            substr(entry["key"], lit(2)).alias("field"), entry["value"].alias("token")
        )

    return _parse_json(
        payload,
        "map<string, string>",
        lambda item: transform(map_entries(item), strip_key_prefix),
    )


def outline(payload: Column) -> Column:
    """Normalize the digits of simple objects, preserving fields and types. Other payloads are unchanged."""
    return when(
        payload.rlike(_SIMPLE_OBJECT_PATTERN), regexp_replace(payload, "[0-9]++", "1")
    ).otherwise(payload)


def is_integer(token: Column) -> Column:
    """Check whether a token is an integer literal of any size, with no fraction or exponent."""
    return token.rlike(r"\A-?[0-9]+\z")


def json_type(token: Column) -> Column:
    """Return the JSON type of a token, distinguishing integers from floats."""
    return (
        when(token.isNull(), "null")
        .when(token.startswith(" "), "string")
        .when(token.startswith("["), "array")
        .when(token.startswith("{"), "object")
        .when(token.isin("true", "false"), "boolean")
        .when(is_integer(token), "integer")
        .otherwise("float")
    )


def _number_or_null(token: Column) -> Column:
    return when(F.ascii(token).between(ord("-"), ord("9")), token)


def as_float(token: Column) -> Column:
    """Cast a numeric token to a finite 32-bit float, otherwise return null."""
    number = _number_or_null(token).try_cast("float")
    return when(F.abs(number) < float("inf"), number)


def as_integer(token: Column, integer_type: str) -> Column:
    """Cast an integer token to ``int`` or ``bigint`` if it fits, otherwise return null."""
    return _number_or_null(token).try_cast(integer_type)


def as_valid_timestamp(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if they are outside the plausible range."""
    return timestamp_seconds(
        when(epoch_seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), epoch_seconds)
    )


def decode_utf8(data: Column | str) -> Column:
    """Decode bytes to a string, or null if they are not valid UTF-8."""
    return try_validate_utf8(data)


def extract_frame_header(data: Column | str) -> Column:
    """Return the header prepended by a schema-registry converter as hex, or an empty string if there is none."""
    return regexp_extract(F.hex(substring(data, 1, 10)), _FRAME_HEADER_PATTERN, 0)
