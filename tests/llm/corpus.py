"""Small synthetic test corpora, including deliberate edge cases."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score label terms digest n_tokens n_bytes held_out block rank distance pivot shard floor token_ids "
    "fingerprint identity leader position size key document copies rate weight col labels _lane _text a.b "
    "count lot draw_key"
).split()

_SYLLABLES = "an ble ed er ing ly nd on or re st the ti é ñ".split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate random text from function words and synthetic words."""
    rng = random.Random(seed)

    def make_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) + rng.choice(
            [""] * 9 + [",", "."]
        )

    return " ".join(make_word() for _ in range(num_words)).capitalize()


EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", "web"),
    (3, " \t\r\n\x0b\x0c ", None),
    (4, "One", "books"),
    (5, generate_prose(5, 60), "books"),
    (5, generate_prose(5, 60), "books"),
    (6, generate_prose(5, 60), "web"),
    (None, generate_prose(7, 40), "web"),
    (None, generate_prose(8, 40), None),
    (-9, generate_prose(9, 30_000), "web"),
    (
        2**63 - 1,
        "ÀB ΟΔΟΣ İstanbul é 日本語 🙂\x00\x1c no\xa0break <|endoftext|> it's 1234",
        "🙂",
    ),
    (10, "x" * 20_000, "books"),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from rows of id, text and optional source."""
    return table(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name the operators use, to test for name collisions."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
