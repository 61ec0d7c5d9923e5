"""Strict parsing of raw JSON lines that distinguishes missing fields from nulls, and strings from numbers.

``from_json`` alone makes neither distinction, and it ignores anything after the first value. To work
around this, every string is prefixed with a letter that no other JSON value starts with. The line is
then parsed inside an array, followed by a sentinel object with an unprefixed key. The parser reaches
the sentinel only if the line is exactly one object, and no input can forge it.

Spark's parser also rejects very long numbers, keys and strings, and very deep nesting. Long lines
that it rejects are therefore reparsed by a fallback parser without those limits.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ABSENT = "absent"
NULL = "null"
STRING = "string"
OTHER = "other"

_STRING_TOKEN = r'"((?:[^"\\]++|\\(?s:.))*+"?)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_LOWEST_PARSER_LIMIT = 1_000

_TOKEN = re.compile(
    r'(?P<string>"[^"\\\x00-\x1f]*(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*)*")'
    r"|(?P<scalar>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)"
    r"|[^ \t\r\n]"
)
_VALUE = ("string", "scalar", "{", "[")
# Allowed next tokens, keyed by (innermost open bracket, previous token kind).
_GRAMMAR = {
    ("", "start"): ("{",),
    ("", "value"): (),
    ("{", "{"): ("name", "}"),
    ("{", "name"): (":",),
    ("{", ":"): _VALUE,
    ("{", "value"): (",", "}"),
    ("{", ","): ("name",),
    ("[", "["): (*_VALUE, "]"),
    ("[", "value"): (",", "]"),
    ("[", ","): _VALUE,
}

_HOUR, _MINUTE = r"(?:[01]\d|2[0-3])", r"[0-5]\d"
_INSTANT_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\dT{_HOUR}:{_MINUTE}:{_MINUTE}(?:\.\d{{1,6}})?(?:Z|[+-]{_HOUR}:{_MINUTE})\z"


def parse_json_lines(
    lines: DataFrame, fields: Sequence[str], line_col: str = "line"
) -> DataFrame:
    """Add a ``malformed`` flag and, per requested top-level field, a struct of ``kind`` and ``text`` (strings only).

    Keys are case-sensitive. For duplicate keys, the last value is used.
    """
    prefixed_json = F.concat(
        F.lit("["),
        F.regexp_replace(line_col, _STRING_TOKEN, '"s$1'),
        F.lit(',{"end":0}]'),
    )
    # A one-element explode prevents Catalyst from inlining from_json into every expression that uses its result.
    parsed = lines.withColumn(
        "_objects",
        F.explode(
            F.array(
                F.from_json(
                    prefixed_json, "array<map<string,string>>", _STRICT_JSON_OPTIONS
                )
            )
        ),
    )
    is_well_formed = F.expr(
        "array_size(_objects) = 2 AND get(_objects, 0) IS NOT NULL AND get(_objects, 1)['end'] = '0'"
    )
    parsed_object = F.when(is_well_formed, F.get("_objects", 0))
    fallback_input = F.when(
        parsed_object.isNull() & (F.octet_length(line_col) > _LOWEST_PARSER_LIMIT),
        F.col(line_col),
    )
    with_content = parsed.withColumn(
        "_content",
        F.coalesce(parsed_object, _parse_without_limits(fallback_input, fields)),
    )
    field_cols = {
        field: _extract_member(F.col("_content"), f"s{field}") for field in fields
    }
    return with_content.withColumns(
        {"malformed": F.isnull("_content"), **field_cols}
    ).drop("_objects", "_content")


def _parse_without_limits(lines: Column, fields: Sequence[str]) -> Column:
    """Extract ``fields``, prefixed as in :func:`parse_json_lines`; return null unless the line is one JSON object."""

    def to_prefixed_value(token: str) -> str | None:
        if token.startswith('"'):
            return "s" + json.loads(token).encode(errors="replace").decode()
        return None if token == "null" else token

    def parse_line(line: str) -> dict[str, str | None] | None:
        bracket_stack = [""]
        prev_kind = "start"
        key = None
        field_values = {}
        for token in _TOKEN.finditer(line):
            allowed = _GRAMMAR[bracket_stack[-1], prev_kind]
            kind = token.lastgroup or token[0]
            if kind == "string" and "name" in allowed:
                kind, key = "name", json.loads(token[0])
            if kind not in allowed:
                return None
            if prev_kind == ":" and len(bracket_stack) == 2 and key in fields:
                field_values[f"s{key}"] = to_prefixed_value(token[0])
            if kind in ("{", "["):
                bracket_stack.append(kind)
            elif kind in ("}", "]"):
                bracket_stack.pop()
            prev_kind = "value" if kind in ("string", "scalar", "}", "]") else kind
        return field_values if (bracket_stack, prev_kind) == ([""], "value") else None

    @F.arrow_udf("map<string, string>")
    def parse_lines_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [line and parse_line(line) for line in batch.to_pylist()],
            pa.map_(pa.string(), pa.string()),
        )

    return parse_lines_udf(lines)


def _extract_member(field_map: Column, prefixed_key: str) -> Column:
    index_from_end = F.nullif(
        F.array_position(F.reverse(F.map_keys(field_map)), prefixed_key), F.lit(0)
    )
    value = F.try_element_at(F.map_values(field_map), -index_from_end.cast("int"))
    is_string = value.startswith("s")
    kind = (
        F.when(index_from_end.isNull(), ABSENT)
        .when(value.isNull(), NULL)
        .when(is_string, STRING)
        .otherwise(OTHER)
    )
    return F.struct(
        kind.alias("kind"), F.when(is_string, F.substr(value, F.lit(2))).alias("text")
    )


def parse_instant(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.ffffff]`` followed by ``Z`` or ``[+-]HH:MM`` as a timestamp; otherwise null."""
    is_utc = text.endswith("Z")
    local_datetime = F.substr(
        text, F.lit(1), F.length(text) - F.when(is_utc, 1).otherwise(6)
    )
    hours, minutes = (
        F.substring(text, start, 2).try_cast("bigint") for start in (-5, -2)
    )
    sign = F.when(F.substring(text, -6, 1) == "-", -1).otherwise(1)
    offset_micros = F.when(is_utc, 0).otherwise(
        sign * (hours * 60 + minutes) * 60_000_000
    )
    local_as_utc = F.concat(local_datetime, F.lit("Z")).try_cast("timestamp")
    return F.when(
        text.rlike(_INSTANT_PATTERN),
        F.timestamp_micros(F.unix_micros(local_as_utc) - offset_micros),
    )
