"""Column expressions for post types, titles and tags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from askmill.functions.columns import ColumnOrName

# Values of post_type_id.
QUESTION, ANSWER = 1, 2

_TAG_PATTERN = "<([^<>]+)>"
# Letters, combining marks and digits, plus the trailing symbols in names such as c++ and c#.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+[+#]*"


def is_question(question_type: int = QUESTION) -> Column:
    """Return whether a post is a question."""
    return F.col("post_type_id") == question_type


def is_answer() -> Column:
    """Return whether a post is an answer."""
    return F.col("post_type_id") == ANSWER


def has_title() -> Column:
    """Return whether the title is neither null nor empty. Whitespace-only titles count as present."""
    return F.col("title") != ""


def parse_tags(tags: ColumnOrName = "tags") -> Column:
    """Parse an ``<a><b>`` string into an array of distinct tags. Null yields an empty array."""
    return F.array_distinct(
        F.regexp_extract_all(F.coalesce(tags, F.lit("")), F.lit(_TAG_PATTERN), 1)
    )


def tokenize_title(title: ColumnOrName = "title") -> Column:
    """Split a title into lowercase tokens, keeping duplicates. Null yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(title, F.lit(""))), F.lit(_WORD_PATTERN), 0
    )
