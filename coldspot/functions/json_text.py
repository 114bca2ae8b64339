"""Strict, lossless JSON parsing on top of ``from_json``."""

import json
import re
import uuid

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    forall,
    from_json,
    lit,
    regexp_replace,
    size,
    struct,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import StringType

from coldspot.functions.binding import let
from coldspot.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Random, so input cannot forge the sentinel and close the envelope early.
_END_SENTINEL = uuid.uuid4().hex
_STRING_TOKEN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+")'
_NONZERO_NUMBER_TOKEN = (
    r"(?=-?[0.]*+[1-9])-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
)
_COLON = r"[ \t\r\n]*+:[ \t\r\n]*+"
_PUNCTUATION = re.compile(r"\s*[{:,]?\s*")


def parse_strict(text: Column, schema: str) -> Column:
    """Parse ``text`` as JSON, returning null unless it is exactly one well-formed value matching ``schema``.

    On its own, ``from_json`` ignores trailing text, returns partial results and accepts a single object as an
    array. Wrapping the input in an envelope makes each of these a detectable error.
    """
    envelope = concat(lit('{"values":['), text, lit(f'],"seal":"{_END_SENTINEL}"}}'))
    parsed = from_json(
        envelope,
        f"values array<{schema}>, seal string, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_envelope(result: Column) -> Column:
        is_valid = (
            (result["seal"] == _END_SENTINEL)
            & result["corrupt"].isNull()
            & (size(result["values"]) == 1)
        )
        return when(is_valid, result["values"][0])

    return let(parsed, unwrap_envelope)


def parse_objects(text: Column, element_schema: str) -> Column:
    """Parse ``text`` as a JSON array of objects, returning null for any other input."""
    elements = parse_strict(text, f"array<{element_schema}>")
    return let(
        elements,
        lambda parsed: when(
            forall(parsed, lambda element: element.isNotNull()), parsed
        ),
    )


def quote_numbers(text: Column, field: str) -> Column:
    """Quote the non-zero numeric values of ``field`` so they don't lose precision by being parsed as doubles."""
    return regexp_replace(
        text, f'"{field}"{_COLON}({_NONZERO_NUMBER_TOKEN})', f'"{field}":"$1"'
    )


def prefix_json_strings(text: Column) -> Column:
    """Prefix every string and field name with ``s``, so the JSON type of a value read as text can be inferred."""
    return regexp_replace(text, _STRING_TOKEN, '"s$1')


def infer_json_type(first_char: Column) -> Column:
    """Infer a value's JSON type from its first character. Assumes ``prefix_json_strings`` was applied."""
    return (
        when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def member_verbatim(document: Column, *path: str) -> Column:
    """Extract the raw text of the member at ``path``. The document must be a valid JSON object containing it.

    Spark's JSON functions re-serialize what they extract, which turns 3.10 into 3.1 and loses precision.
    """

    @arrow_udf(StringType())
    def extract_member(documents: pa.Array) -> pa.Array:
        return pa.array(
            [_find_member(text, 0, path)[0] for text in documents.to_pylist()],
            pa.string(),
        )

    return extract_member(document)


def parse_fields_exact(text: Column, *names: str) -> Column:
    """Parse the named fields of a JSON array of objects into structs of variants; return null for any other input.

    This is a fallback for the rare valid JSON that Spark rejects or parses incorrectly. Non-zero numbers are
    returned as strings with their exact digits, and nested arrays and objects as ``true``.
    """

    @arrow_udf("array<array<string>>")
    def extract_fields(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_scalar_fields(text, names) for text in texts.to_pylist()],
            pa.list_(pa.list_(pa.string())),
        )

    def to_variant_struct(fields: Column) -> Column:
        return struct(
            *(try_parse_json(fields[i]).alias(name) for i, name in enumerate(names))
        )

    return transform(extract_fields(text), to_variant_struct)


def _extract_scalar_fields(
    text: str | None, names: tuple[str, ...]
) -> list[list[str | None]] | None:
    def parse_exact_number(token: str) -> str | int:
        return token if re.fullmatch(_NONZERO_NUMBER_TOKEN, token) else 0

    def to_json_scalar(value: object) -> str:
        return "true" if isinstance(value, list | dict) else json.dumps(value)

    try:
        elements = text and json.loads(
            text,
            parse_int=parse_exact_number,
            parse_float=parse_exact_number,
            parse_constant=int,
        )
    except (ValueError, RecursionError):
        return None
    if not isinstance(elements, list) or not all(
        isinstance(element, dict) for element in elements
    ):
        return None
    return [
        [to_json_scalar(element[name]) if name in element else None for name in names]
        for element in elements
    ]


def _find_member(
    document: str, position: int, path: tuple[str, ...]
) -> tuple[str | None, int]:
    """Return the raw text at ``path`` in the object starting at ``position``, and that object's end offset."""
    raw_decode = json.JSONDecoder(parse_int=str, parse_float=str).raw_decode
    member_text = None
    position = _PUNCTUATION.match(document, position).end()
    while document[position] != "}":
        name, position = raw_decode(document, position)
        start = _PUNCTUATION.match(document, position).end()
        if name == path[0] and path[1:] and document[start] == "{":
            member_text, end = _find_member(document, start, path[1:])
        else:
            _, end = raw_decode(document, start)
            member_text = document[start:end] if (name,) == path else member_text
        position = _PUNCTUATION.match(document, end).end()
    return member_text, position + 1
