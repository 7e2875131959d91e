"""Extract XML attributes from lines that each contain one ``<row ... />`` element.

Spark's ``from_xml`` creates a new parser for every value, which costs far more than the parsing
itself. Lines in the plain format used by dumps therefore take a fast path that splits on quotes,
and all others fall back to the parser. Both paths produce the same values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.sources.schemas import TEXT, build_schema

_SINGLE_ROW_PATTERN = r"\A\s*+<row\b[^<]*/>\s*+\z"
_CORRUPT_RECORD_COLUMN = "unparsed"
_XML_OPTIONS = {
    "attributePrefix": "_",
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# The ampersand must come last to avoid double decoding.
_XML_ENTITIES = {
    "lt": "<",
    "gt": ">",
    "quot": '"',
    "#x9": "\t",
    "#xA": "\n",
    "#xD": "\r",
    "amp": "&",
}
# Java regex uses a lookup table for listed characters, but tests ranges and negations sequentially.
_PLAIN_ASCII_PATTERN = "(?>[{}]*)".format(
    "".join(rf"\x{code:X}" for code in range(0x20, 0x7F) if chr(code) not in '"<&')
)
_NON_ASCII_OR_ENTITY_PATTERN = (
    rf"(?:[^\x00-\x7E\x{{FFFE}}\x{{FFFF}}]|&(?:{'|'.join(_XML_ENTITIES)});)"
)
# A plain value contains nothing a parser would reject or normalise, and cannot be mistaken for an attribute name.
_PLAIN_VALUE_PATTERN = rf'"{_PLAIN_ASCII_PATTERN}(?:{_NON_ASCII_OR_ENTITY_PATTERN}{_PLAIN_ASCII_PATTERN})*+(?<!=)"'
_PLAIN_ROW = rf"\A *+<row(?: [A-Z](?>\w*)={_PLAIN_VALUE_PATTERN})++ ?+/>\z"


def with_attributes(lines: DataFrame, attributes: Mapping[str, str]) -> DataFrame:
    """Add string columns parsed from ``line``. ``attributes`` maps column names to XML attribute names.

    Missing attributes are null. ``is_row`` indicates whether the line is a single well-formed element.
    """
    line = F.col("line")
    tokens = F.col("pieces")
    parsed = F.col("parsed")
    is_plain = F.col("is_plain")
    names = list(attributes.values())
    xml_schema = build_schema(
        dict.fromkeys([*(f"_{name}" for name in names), _CORRUPT_RECORD_COLUMN], TEXT)
    )
    positions = {name: F.col(f"place_of_{name}") for name in names}

    def extract_attribute(name: str) -> Column:
        plain_value = F.when(
            positions[name] > 0, _decode_entities(F.get(tokens, positions[name]))
        )
        return F.when(is_plain, plain_value).otherwise(parsed[f"_{name}"])

    return (
        lines.withColumn("pieces", F.split(F.substring_index(line, "<row", -1), '"'))
        .withColumns(
            {
                f"place_of_{name}": F.array_position(tokens, f" {name}=").cast("int")
                for name in names
            }
        )
        .withColumn(
            "is_plain",
            line.rlike(_PLAIN_ROW)
            & _has_unambiguous_attribute_names(
                line, tokens, names, list(positions.values())
            ),
        )
        .withColumn(
            "parsed",
            F.when(
                ~is_plain & line.rlike(_SINGLE_ROW_PATTERN),
                F.from_xml(F.trim(line), xml_schema, _XML_OPTIONS),
            ),
        )
        .select(
            *lines.columns,
            *(
                extract_attribute(name).alias(column)
                for column, name in attributes.items()
            ),
            (
                is_plain
                | (parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull())
            ).alias("is_row"),
        )
    )


def _has_unambiguous_attribute_names(
    line: Column, tokens: Column, names: Sequence[str], positions: Sequence[Column]
) -> Column:
    """Check that a plain row has no duplicate attributes and no case variants of ``names``."""
    matched_count = sum((position > 0).cast("int") for position in positions)
    actual_names = F.regexp_extract_all(F.lower(line), F.lit(r' (\w++)="[^"]*+"'), 1)
    distinct_extra_count = F.size(
        F.array_except(actual_names, F.lit([name.lower() for name in names]))
    )
    extra_count = F.shiftright(F.size(tokens), 1) - matched_count
    return F.when(extra_count == 0, True).otherwise(extra_count == distinct_extra_count)


def _decode_entities(text: Column) -> Column:
    decoded = text
    for entity, character in _XML_ENTITIES.items():
        decoded = F.replace(decoded, F.lit(f"&{entity};"), F.lit(character))
    return F.when(text.contains("&"), decoded).otherwise(text)
