"""Column expressions for parsing RFC 4180 CSV records.

Spark's CSV reader binds columns by position, silently repairs malformed quoting and cannot split a
file with multiline fields, so the loader uses these regexes instead. Every quantifier is possessive,
so matching takes linear time and constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'

_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",]*+)'
_VALID_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = rf'\G"?+((?<="){_QUOTED_CONTENT}|[^",]*+)"?+,'

# Record boundary detection is lenient: only a leading quote opens a quoted field, so a
# misplaced quote corrupts its own record but not the rest of the file.
_ANY_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,\n]*+'
_CLOSED_RECORD = rf"{_ANY_FIELD}(?:,{_ANY_FIELD})*+(?=\n|\z)"
_OPTIONAL_BOM = r"(?:\A\x{FEFF})?+"
_RECORD = rf"\G{_OPTIONAL_BOM}(?!\z)({_CLOSED_RECORD}|(?s:.*+))\n?"
_LINE = r"\G(?!\z)([^\n]*+)\n?"
_ENDS_IN_QUOTES = rf'\A(?:{_ANY_FIELD},)*+"{_QUOTED_CONTENT}\z'


def split_fields(record: Column) -> Column:
    """Split a record into fields without outer quotes; null if a quote is unclosed or misplaced."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_CONTENT), 1
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        record.rlike(_VALID_RECORD), fields
    )


def field_text(field: Column) -> Column:
    """Unescape doubled quotes in a field returned by ``split_fields``."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def split_records(content: Column) -> Column:
    """Split a file into records, skipping any BOM. An unclosed quote consumes the rest of the file."""
    return F.regexp_extract_all(content, F.lit(_RECORD), 1)


def split_if_unclosed(record: Column) -> Column:
    """Split a record with an unclosed quote into physical lines; otherwise wrap it in an array."""
    lines = F.regexp_extract_all(record, F.lit(_LINE), 1)
    return F.when(record.rlike(_ENDS_IN_QUOTES), lines).otherwise(F.array(record))


def first_record(content: Column) -> Column:
    """Return the first record ``split_records`` would produce, without parsing the rest."""
    return F.regexp_extract(content, _RECORD, 1)


def ends_in_quotes(line: Column, *, starts_in_quotes: bool) -> Column:
    """Return whether a physical line ends inside a quoted field, meaning its record continues."""
    normalised_line = F.concat(F.lit('"'), line) if starts_in_quotes else line
    # Doubled quotes never change the quoting state, regardless of position.
    has_unpaired_quote = F.replace(line, F.lit('""')).contains('"')
    return F.when(has_unpaired_quote, normalised_line.rlike(_ENDS_IN_QUOTES)).otherwise(
        starts_in_quotes
    )


def strip_line_ending(record: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
