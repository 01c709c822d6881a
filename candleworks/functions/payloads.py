"""Strict parsing of JSON payloads and their numeric values."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, LongType, StructType

from candleworks.functions.columns import ColumnOrName, evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}

# Spark's cast alone would also accept NaN, Infinity, hexadecimal and Java's "1d" and "1f".
_DECIMAL_PATTERN = r"\A\s*+[-+]?[\d.]++(?:[eE][-+]?\d++)?\s*+\z"

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'

# Prefixed to every string during fallback parsing. No other JSON value can start with it.
_STRING_MARKER = "~"

# Random sentinel keys, so that a payload cannot spoof them.
_FIRST_KEY = uuid.uuid4().hex
_LAST_KEY = uuid.uuid4().hex


def _from_json_strict(
    text: ColumnOrName, data_type: str, fallback: Column | None = None
) -> Column:
    """Parse exactly one JSON value, rejecting trailing content that ``from_json`` would ignore.

    The text is wrapped in an object between two sentinel keys. It is a single complete value if
    exactly those two keys are parsed. A syntax error or type mismatch at any depth returns
    ``fallback``.
    """
    prefix = f'{{"sealed":{{"{_FIRST_KEY}":'
    suffix = f',"{_LAST_KEY}":null}}}}'
    schema = f"sealed map<string, {data_type}>, damaged string"
    return evaluate_once(
        F.from_json(
            F.concat(F.lit(prefix), text, F.lit(suffix)), schema, _STRICT_JSON_OPTIONS
        ),
        lambda parsed: F.when(F.isnotnull(parsed["damaged"]), fallback).when(
            F.map_keys(parsed["sealed"]) == F.lit([_FIRST_KEY, _LAST_KEY]),
            parsed["sealed"][_FIRST_KEY],
        ),
    )


def _parse_nested(value: Column, data_type: DataType) -> Column:
    """Recursively parse ``value``: a marker-prefixed string, or raw JSON of any other type."""
    text = F.when(
        value.startswith(_STRING_MARKER), F.substr(value, F.lit(2))
    ).otherwise(value)
    match data_type:
        case ArrayType():
            elements = F.when(
                value.startswith("["), F.from_json(value, "array<string>")
            )
            return F.transform(
                elements, lambda x: _parse_nested(x, data_type.elementType)
            )
        case StructType():
            marked_schema = ", ".join(
                f"`{_STRING_MARKER}{name}` string" for name in data_type.names
            )

            def parse_fields(raw_struct: Column) -> Column:
                fields = (
                    _parse_nested(raw_struct[_STRING_MARKER + f.name], f.dataType)
                    for f in data_type
                )
                return F.struct(
                    *(f.alias(name) for f, name in zip(fields, data_type.names))
                )

            parsed_struct = evaluate_once(
                F.from_json(value, marked_schema), parse_fields
            )
            return F.when(value.startswith("{"), parsed_struct)
        case DoubleType():
            return parse_decimal(text)
        case LongType():
            return value.try_cast("bigint")
    return text


def parse_json(text: ColumnOrName, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, or return null if it is not one JSON value of that type.

    Supports arrays, structs, strings, doubles (quoted or unquoted) and bigints (unquoted only).
    A nested value of the wrong type becomes null without affecting its siblings; only those
    payloads use the slower fallback parser. For duplicate keys, the last value is used.
    """
    marked_json = _from_json_strict(
        F.regexp_replace(text, _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1"'), "string"
    )
    fallback = evaluate_once(
        marked_json, lambda value: _parse_nested(value, DataType.fromDDL(data_type))
    )
    return _from_json_strict(text, data_type, fallback)


def parse_number_rows(text: ColumnOrName) -> Column:
    """Parse an array of arrays of optionally quoted numbers with :func:`parse_json`."""
    return parse_json(text, "array<array<double>>")


def parse_decimal(text: Column) -> Column:
    """Parse decimal or scientific notation as a double. Return null for any other text."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text).try_cast("double")


def is_finite(number: ColumnOrName) -> Column:
    """Check that a double is neither NaN nor infinite (e.g. ``1e999``). Null stays null."""
    return F.abs(number) < float("inf")
