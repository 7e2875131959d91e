"""Strict parsing of exported values. Invalid strings become null, and whitespace is not trimmed.

Spark's casts accept far more than the export format allows (padding, ``2020`` as a timestamp,
``yes`` as a boolean), so each cast is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A[+-]?[0-9]+(?:\.0)?\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_BOOLEAN = r"\A(?i:true|false)\z"
_TIMESTAMP = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?)?\z"


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign and an optional ``.0`` suffix."""
    return F.when(
        text.rlike(_INTEGER), F.substring_index(text, ".", 1).try_cast("bigint")
    )


def parse_double(text: Column) -> Column:
    """Parse a decimal number with an optional exponent as a double."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false``, ignoring case."""
    return F.when(text.rlike(_BOOLEAN), text.try_cast("boolean"))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO date with an optional time after ``T`` or a space, at microsecond precision."""
    return F.when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))


# Narrowest type first, because type inference tries the parsers in this order.
PARSERS = {
    "bigint": parse_integer,
    "double": parse_double,
    "boolean": parse_boolean,
    "timestamp_ntz": parse_timestamp,
}

# Maps each additional type to the type it is parsed as before casting.
_PARSER_TYPE_ALIASES = {
    **dict.fromkeys(["tinyint", "smallint", "int"], "bigint"),
    **dict.fromkeys(["date", "timestamp"], "timestamp_ntz"),
    "float": "double",
}


def parse_as(text: Column, kind: str) -> Column:
    """Parse a string as a Spark type such as ``int`` or ``decimal(9,2)``; null if out of range."""
    if kind == "string":
        return text
    if kind in PARSERS:
        return PARSERS[kind](text)
    if kind in _PARSER_TYPE_ALIASES:
        return PARSERS[_PARSER_TYPE_ALIASES[kind]](text).try_cast(kind)
    if kind.startswith("decimal"):
        return F.when(text.rlike(_DECIMAL), text.try_cast(kind))
    raise ValueError(f"Exported text cannot be read as {kind}.")
