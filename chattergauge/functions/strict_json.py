"""Strict JSON parsing that requires the entire input to be a single valid JSON value.

Spark's parsers stop after the first value and ignore trailing content, so a complete response
followed by a proxy error message would be accepted. This module wraps the input in a three-element
array between two unguessable sentinels and accepts it only if both are parsed in position. Input
that closes the array early or opens another one displaces a sentinel.

Duplicate keys are allowed within an object; the last value is used.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    lit,
    size,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}
_SENTINEL_TOKEN = secrets.token_hex(8)
_SENTINEL_JSON = f'{{"seal":"{_SENTINEL_TOKEN}"}}'


def _wrap_in_envelope(text: Column | str) -> Column:
    return concat(
        lit(f'{{"values":[{_SENTINEL_JSON},'), text, lit(f",{_SENTINEL_JSON}]}}")
    )


def _parse_typed(text: Column | str, data_type: str) -> Column:
    """Parse the envelope's values as an array of `data_type`, or null on a syntax or type error.

    The result is wrapped in a single-element array so that a lambda can use it without reparsing.
    """
    schema = f"values array<{data_type}>, rejected string"
    parsed = from_json(_wrap_in_envelope(text), schema, _STRICT_OPTIONS)
    return transform(array(parsed), lambda x: when(x["rejected"].isNull(), x["values"]))


def is_valid(text: Column | str) -> Column:
    def has_valid_envelope(values: Column) -> Column:
        has_sentinels = get(values, 0).contains(_SENTINEL_TOKEN) & get(
            values, 2
        ).contains(_SENTINEL_TOKEN)
        return coalesce((size(values) == 3) & has_sentinels, lit(False))

    return exists(_parse_typed(text, "string"), has_valid_envelope)


def extract_string(text: Column | str, *path: str) -> Column:
    """Extract the string at a key path in valid JSON, or null if it is missing or not a string."""
    schema = reduce(
        lambda inner, key: f"struct<{key}:{inner}>", reversed(path), "variant"
    )
    value = reduce(lambda outer, key: outer[key], path, from_json(text, schema))
    # Strings are the only JSON values that can be cast to binary.
    return value.try_cast("binary").cast("string")


def parse_document(text: Column | str) -> Column:
    """Parse arbitrary JSON into a variant for `extract_value`. Return null on duplicate keys."""
    return try_parse_json(_wrap_in_envelope(text))


def extract_value(document: Column, path: str, data_type: str) -> Column:
    """Extract `path` from a parsed document as `data_type`, or null if invalid or missing."""
    first, last = (
        try_variant_get(document, f"$.values[{i}].seal", "string") for i in (0, 2)
    )
    value = try_variant_get(document, path.replace("$", "$.values[1]", 1), data_type)
    return when((first == _SENTINEL_TOKEN) & (last == _SENTINEL_TOKEN), value)


def parse_field(text: Column | str, name: str, data_type: str) -> Column:
    """Parse a JSON field as `data_type`, nulling mismatched parts. Return null for invalid JSON.

    The typed parser skips unused fields and allows duplicate keys, but cannot distinguish type
    mismatches from syntax errors. The few inputs it rejects fall back to the variant parser.
    """

    def extract_if_valid(values: Column) -> Column:
        first, value, last = (get(values, i) for i in range(3))
        return when(
            (first["seal"] == _SENTINEL_TOKEN) & (last["seal"] == _SENTINEL_TOKEN),
            value[name],
        )

    typed = transform(
        _parse_typed(text, f"struct<{name}:{data_type}, seal:string>"), extract_if_valid
    )[0]
    return coalesce(typed, extract_value(parse_document(text), f"$.{name}", data_type))
