"""Strict parsing and serialization of gateway JSON payloads.

Values are parsed as `variant`, which preserves distinctions that a typed `from_json` would lose:
missing keys versus null values, and unquoted versus quoted numbers.
"""

import re
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    instr,
    length,
    lit,
    replace,
    rpad,
    schema_of_variant,
    size,
    struct,
    substr,
    substring,
    substring_index,
    to_json,
    unix_micros,
    when,
)

from frostline.functions.columns import as_column, let
from frostline.functions.times import from_micros

# Rejection reason for a payload that is not exactly one JSON object.
MALFORMED = "malformed"

# Randomly generated so that senders cannot forge it in a payload.
_SENTINEL = uuid4().hex
# Matches a capital I outside string literals, which can only start an infinity literal.
_UNQUOTED_INFINITY = r'(?s)\A(?:[^"I]++|"(?:[^"\\]++|\\.)*+")*+I'
_DECIMAL_NUMBER = r"\A[+-]?+(\d++\.?+\d*+|\.\d++)([eE][+-]?+\d++)?+\z"
_ISO_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d++)?+(Z|[+-]\d\d:\d\d)?+\z"

_JSON_WHITESPACE = r"[ \t\r\n]*+"
# Values that all JSON parsers agree on: no escaped surrogates, negative zero or very large numbers.
_SIMPLE_JSON_STRING = (
    r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u(?![dD][89a-fA-F])\p{XDigit}{4})*+"'
)
_SIMPLE_JSON_NUMBER = (
    r"(?:-(?=[0.]*+[1-9]))?+(?:0|[1-9]\d{0,17}+)(?:\.\d{1,20}+)?+(?:[eE][+-]?+\d\d?+)?+"
)


def matches_flat_schema(
    payload: str, keys: Sequence[str], numeric_keys: Sequence[str]
) -> Column:
    """Check that the payload is one JSON object with exactly these keys and the expected types.

    `numeric_keys` hold numbers and the rest hold strings; any value may be null. Any key order is
    accepted, but the given order is fastest. Matching payloads can be parsed without `variant`,
    whose casts cost several times as much as parsing. A non-matching payload may still be valid.
    """
    patterns = {
        key: _SIMPLE_JSON_NUMBER if key in numeric_keys else _SIMPLE_JSON_STRING
        for key in keys
    }
    # Each member ends in an empty capture group, so its backreference fails if the key is missing.
    member = "|".join(
        f'{re.escape(key)}"{_JSON_WHITESPACE}:{_JSON_WHITESPACE}(?:{pattern}|null)()'
        for key, pattern in patterns.items()
    )
    backrefs = "".join(rf"\{group}" for group in range(1, len(patterns) + 1))
    terminator = (
        rf"{_JSON_WHITESPACE}(?:,{_JSON_WHITESPACE}(?!\z)|\}}{_JSON_WHITESPACE}\z)"
    )
    members = f'(?:"(?:{member}){terminator}){{{len(patterns)}}}'
    matches_any_order = F.col(payload).rlike(
        rf"\A{_JSON_WHITESPACE}\{{{_JSON_WHITESPACE}{members}\z{backrefs}"
    )
    ordered_members = ", ?+".join(
        f'"{re.escape(key)}": ?+(?:{v}|null)' for key, v in patterns.items()
    )
    return F.col(payload).rlike(rf"\A\{{{ordered_members}\}}\z") | matches_any_order


def parse_object(payload: Column | str, object_type: str, variant_key: str) -> Column:
    """Parse exactly one JSON object as `object_type` (a struct or map), otherwise return null.

    `from_json` stops after the first value and ignores trailing content. To detect this, the
    payload is wrapped in an array between two sentinel objects, which parse in the expected
    positions only if there is no extra content. `variant_key` holds the sentinel and can be any
    key that the type reads as a variant. An outer wrapper object captures errors that the parser
    skipped. Of the parser's non-standard numeric literals, only NaN is accepted.
    """

    def extract_payload(wrapper: Column) -> Column:
        elements = wrapper["elements"]
        first, last = (
            get(elements, index)[variant_key].cast("string") for index in (0, 2)
        )
        is_single_value = (
            (size(elements) == 3) & (first == _SENTINEL) & (last == _SENTINEL)
        )
        return when(is_single_value & wrapper["corrupt"].isNull(), get(elements, 1))

    payload = as_column(payload)
    sentinel_json = f'{{"{variant_key}":"{_SENTINEL}"}}'
    parsed = from_json(
        concat(
            lit(f'{{"elements":[{sentinel_json},'), payload, lit(f",{sentinel_json}]}}")
        ),
        f"elements array<{object_type}>, corrupt string",
        {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "corrupt"},
    )
    ends_with_brace = payload.endswith("}") | payload.rlike(r"\}\s+\z")
    has_infinity = (payload.contains("Inf") | payload.contains("INF")) & payload.rlike(
        _UNQUOTED_INFINITY
    )
    return when(ends_with_brace & ~has_infinity, let(parsed, extract_payload))


def json_type(value: Column) -> Column:
    """Return a variant's JSON type name: string, number, boolean, null, array or object."""
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    return (
        when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "null")
        .when(variant_type == "ARRAY", "array")
        .when(variant_type == "OBJECT", "object")
        .when(variant_type.isNotNull(), "number")
    )


def text_value(value: Column, max_length: int | None = None) -> Column:
    """Extract a JSON string, returning null for other types or if it exceeds `max_length`."""
    text = when(schema_of_variant(value) == "STRING", value.cast("string"))
    if max_length is None:
        return text
    return let(text, lambda col: when(length(col) <= max_length, col))


def _is_not_string_or_boolean(value: Column) -> Column:
    """Exclude strings and booleans, the only non-numeric JSON types that can cast to numbers."""
    return ~schema_of_variant(value).isin("STRING", "BOOLEAN")


def parse_json_number(value: Column) -> Column:
    """Parse an unquoted JSON number as a double, otherwise return null."""
    return when(_is_not_string_or_boolean(value), value.try_cast("double"))


def parse_sensor_value(value: Column) -> Column:
    """Parse a finite decimal number, quoted or unquoted, as a double, otherwise return null."""
    is_well_formed = _is_not_string_or_boolean(value) | value.cast("string").rlike(
        _DECIMAL_NUMBER
    )
    number = when(is_well_formed, value.try_cast("double"))
    return let(number, lambda col: when(F.abs(col) < float("inf"), col))


def parse_event_time(text: Column | str) -> Column:
    """Parse an ISO-8601 string as a UTC timestamp truncated to microseconds, or null if invalid.

    Strings without an offset are interpreted as UTC.
    """

    def ensure_offset(col: Column) -> Column:
        has_offset = substring(col, -6, 1).isin("+", "-") | col.endswith("Z")
        zoned_text = when(has_offset, col).otherwise(concat(col, lit("Z")))
        return when(col.rlike(_ISO_TIME), zoned_text)

    # Repeated references to a named column are cheap, and `let` would prevent Spark codegen.
    zoned_text = (
        ensure_offset(F.col(text))
        if isinstance(text, str)
        else let(text, ensure_offset)
    )
    return from_micros(unix_micros(zoned_text.try_cast("timestamp")))


def format_event_time(timestamp: Column | str) -> Column:
    """Format a UTC timestamp as ISO-8601 with +00:00 and, if nonzero, six fractional digits."""
    text = replace(as_column(timestamp).cast("string"), lit(" "), lit("T"))
    decimal_point = instr(text, ".")
    padded = when(decimal_point > 0, rpad(text, decimal_point + 6, "0")).otherwise(text)
    return concat(padded, lit("+00:00"))


def json_object(*fields: Column | str) -> Column:
    """Serialize the fields as a JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def single_line(json_text: Column | str) -> Column:
    """Replace line breaks with spaces. Valid JSON only has them between tokens, so this is safe."""
    without_newlines = replace(as_column(json_text), lit("\n"), lit(" "))
    return replace(without_newlines, lit("\r"), lit(" "))


def format_dead_letter(payload: str, error: str, is_object: Column) -> Column:
    """Format a rejected payload and its error on one line: `{"corrupted_event": ..., "error": ...}`.

    JSON objects are embedded as objects and all other payloads as strings, so the envelope can
    always be parsed.
    """
    event_col = F.col(payload).alias("corrupted_event")
    error_col = F.col(error).alias("error")
    suffix = substr(json_object(error_col), lit(2))
    envelope = concat(
        lit('{"corrupted_event":'), single_line(payload), lit(","), suffix
    )
    return when(is_object, envelope).otherwise(json_object(event_col, error_col))
