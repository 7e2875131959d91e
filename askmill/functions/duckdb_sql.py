"""DuckDB equivalents of the shared expressions, for the reference queries used to test the jobs."""

SELECTED_VOTES_FILTER = "vote_type_id IN (3, 4, 12)"
TAGS_EXPR = "list_distinct(regexp_extract_all(tags, '<([^<>]+)>', 1))"


def period(timestamp: str) -> str:
    """Return SQL that labels a timestamp using the default periods."""
    return (
        f"CASE WHEN year({timestamp}) BETWEEN 2019 AND 2021 THEN 'during'"
        f" WHEN year({timestamp}) = 2022 THEN 'after' ELSE 'before' END"
    )


def integer(text: str) -> str:
    """Return SQL that parses an exported string as a 64-bit integer, or null if invalid."""
    return rf"try_cast(regexp_extract({text}, '^([+-]?[0-9]+)(\.0)?$', 1) AS BIGINT)"


def timestamp(text: str) -> str:
    """Return SQL that parses an exported string as a timestamp, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS TIMESTAMP) END"
