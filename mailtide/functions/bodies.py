"""Strict JSON parsing of response bodies.

A response is valid if its status is 200 and its body is exactly one well-formed JSON object.
`from_json` stops reading after the first value, so it would accept `{} <html>`. The body is
therefore parsed as the first element of an array that ends with a sentinel object: the sentinel is
the second and last element only if the body was a single complete value. It contains the body's
hash, so a body cannot spoof it. This validates and decodes the body in a single parse.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    regexp_replace,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

OK, NOT_FOUND, THROTTLED = 200, 404, 429

# By default, Spark's JSON parser treats very long strings or numbers, or deep nesting, as a malformed record.
NO_PARSER_LIMITS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)

# The field name limit is not configurable. No schema has names this long, so parsing is retried with them blanked.
_MAX_FIELD_NAME_LENGTH = 50_000
_STRING_CHARACTER = r'[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4}'
_JSON_STRING_PATTERN = rf'(?s)"(?:(?:{_STRING_CHARACTER}){{{_MAX_FIELD_NAME_LENGTH // 4},}}+(?="\s*:)|((?:[^"\\]++|\\.)*+))("?)'

_END_MARKER = "_end_of_body"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **NO_PARSER_LIMITS,
}


def _parse_if_valid(
    status: Column,
    body: Column,
    schema: StructType,
    extract: Callable[[Column], Column],
) -> Column:
    checksum = xxhash64(body)
    element_schema = StructType([*schema.fields, StructField(_END_MARKER, LongType())])

    def extract_if_complete(elements: Column) -> Column:
        payload = get(elements, 0)
        sentinel = get(elements, 1)[_END_MARKER]
        return when(
            (size(elements) == 2) & payload.isNotNull() & (sentinel == checksum),
            extract(payload),
        )

    def try_parse(acc: Column, blank_long_names: Column) -> Column:
        sanitized = when(
            octet_length(body) > _MAX_FIELD_NAME_LENGTH,
            regexp_replace(body, _JSON_STRING_PATTERN, '"$1$2'),
        )
        text = when(blank_long_names, sanitized).otherwise(body)
        wrapped = concat(
            lit("["),
            text,
            lit(f',{{"{_END_MARKER}":'),
            checksum.cast("string"),
            lit("}]"),
        )
        parsed = from_json(wrapped, ArrayType(element_schema), _STRICT_JSON)
        # The single-element array binds the parsed value to a lambda variable, to avoid reparsing on each use.
        return coalesce(acc, transform(array(parsed), extract_if_complete)[0])

    # Fast path: most statistics bodies are exactly `{}` and need no parsing.
    null_fields = struct(
        *[lit(None).cast(field.dataType).alias(field.name) for field in element_schema]
    )
    return when(
        status == OK,
        aggregate(
            lit([False, True]), when(body == "{}", extract(null_fields)), try_parse
        ),
    )


def decode(status: Column, body: Column, schema: StructType) -> Column:
    """Parse a valid response into a struct with the fields in `schema`. Return null for invalid responses."""
    return _parse_if_valid(
        status, body, schema, lambda fields: fields.dropFields(_END_MARKER)
    )


def is_valid_response(status: Column, body: Column) -> Column:
    """Return whether a response is valid. Never null."""
    return _parse_if_valid(
        status, body, StructType(), lambda fields: lit(True)
    ).isNotNull()
