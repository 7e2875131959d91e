"""Detect licence notices and SPDX identifier tags, and score how much they restrict reuse.

One Aho-Corasick pass over a text's words finds every notice phrase and every tag. The expression
after a tag is parsed with the shunting-yard algorithm and evaluated: ``OR`` takes the more permissive
operand, ``AND`` takes the more restrictive one, and a ``WITH`` exception lowers copyleft to weak copyleft.
"""

import re
from collections.abc import Iterator, Mapping
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame

from askmill.llm.texts import map_texts, text_bytes

# Lower-case notice phrases mapped to their licence labels.
PHRASES = {
    "all rights reserved": "reserved",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "attribution sharealike": "cc-by-sa",
    "attribution noncommercial": "cc-by-nc",
    "attribution noderivatives": "cc-by-nd",
    "cc0": "cc0",
    "the public domain": "public-domain",
    "general public license": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
}

FREE = 0.0
ATTRIBUTION = 0.2
WEAK_COPYLEFT = 0.4
COPYLEFT = 0.6
LIMITED_USE = 0.8
NO_GRANT = 1.0
UNKNOWN = "unknown"

# Reuse restriction score for each label. Unlisted labels default to NO_GRANT.
RESTRICTIONS = {
    **dict.fromkeys(["public-domain", "cc0", "unlicense", "0bsd"], FREE),
    **dict.fromkeys(["mit", "apache", "bsd", "isc", "zlib", "cc-by"], ATTRIBUTION),
    **dict.fromkeys(["lgpl", "mpl", "epl", "cddl"], WEAK_COPYLEFT),
    **dict.fromkeys(["gpl", "agpl", "gfdl", "cc-by-sa"], COPYLEFT),
    **dict.fromkeys(["cc-by-nc", "cc-by-nd"], LIMITED_USE),
}

SCAN_FIELDS = (
    "n_words long, notices array<struct<word: long, phrase: string, label: string>>, "
    "tags array<struct<word: long, expression: string, restriction: double>>, "
    "labels array<string>, restriction double"
)

_SPDX_TAG = "spdx license identifier"
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_NON_WORD_TO_SPACE = bytes(
    byte if _WORD.match(bytes([byte])) else 0x20 for byte in range(0x100)
)
_SPDX_EXPRESSION = re.compile(rb"[ \t]*:?([0-9a-z.+() \t-]*)")
_EXPRESSION_TOKEN = re.compile(r"[()]|[0-9a-z](?:[0-9a-z.+-]*[0-9a-z+])?")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


def scan_licences(docs: DataFrame, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """Return ``doc_id`` and the ``SCAN_FIELDS`` for each row, in one pass without a shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0. Phrases match
    case-insensitively and across punctuation and line breaks. ``notices`` lists every phrase match,
    including overlaps. ``labels`` are sorted and distinct. ``restriction`` ranges from 0 (no notice or
    unrestricted) to 1 (no rights granted) and is the maximum over all notices and tags; phrases inside
    a tag are scored only through its expression. A malformed expression or an unlisted identifier is
    labelled ``unknown`` and scored as ``NO_GRANT``.

    Null and empty texts have no words and no notices. Null ids and duplicate rows are scanned
    normally, and extra columns are ignored.
    """
    phrase_items = tuple(phrases.items())
    return map_texts(
        docs,
        text_bytes(),
        lambda text: _scan(text, _build_automaton(phrase_items)),
        SCAN_FIELDS,
    )


def evaluate(expression: str) -> tuple[str, set[str], float]:
    """Evaluate the SPDX expression at the start of a lower-case line, returning its text, labels and restriction."""
    postfix, parsed_length = _to_postfix(expression)
    if not postfix:
        return "", {UNKNOWN}, NO_GRANT
    operands: list[tuple[set[str], float]] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            label = _get_licence_family(token)
            operands.append(({label}, RESTRICTIONS.get(label, NO_GRANT)))
            continue
        (right_labels, right), (left_labels, left) = operands.pop(), operands.pop()
        if token == "with":
            operands.append((left_labels, WEAK_COPYLEFT if left == COPYLEFT else left))
        else:
            operands.append(
                (
                    left_labels | right_labels,
                    max(left, right) if token == "and" else min(left, right),
                )
            )
    return expression[:parsed_length].strip(), *operands.pop()


def _to_postfix(expression: str) -> tuple[list[str], int]:
    """Convert to postfix by shunting-yard, up to the first unexpected token. A malformed prefix gives no tokens."""
    output = []
    operators = []
    depth = 0
    expects_operand = True
    parsed_length = 0
    for match in _EXPRESSION_TOKEN.finditer(expression):
        token = match[0]
        if expects_operand == (token in _PRECEDENCE or token == ")") or (
            token == ")" and not depth
        ):
            break
        if token == "(":
            operators.append(token)
            depth += 1
        elif token == ")":
            output += iter(operators.pop, "(")
            depth -= 1
        elif token in _PRECEDENCE:
            while operators and _PRECEDENCE.get(operators[-1], 0) >= _PRECEDENCE[token]:
                output.append(operators.pop())
            operators.append(token)
        else:
            output.append(token)
        expects_operand = token == "(" or token in _PRECEDENCE
        parsed_length = match.end()
    return (
        ([], 0)
        if expects_operand or depth
        else (output + operators[::-1], parsed_length)
    )


def _get_licence_family(identifier: str) -> str:
    """Return the longest label that prefixes the identifier, e.g. ``cc-by-nc`` for ``cc-by-nc-sa-4.0``."""
    normalised = f"{identifier.rstrip('+')}-"
    return max(
        (label for label in RESTRICTIONS if normalised.startswith(f"{label}-")),
        key=len,
        default=UNKNOWN,
    )


@lru_cache(maxsize=1)
def _build_automaton(phrases: tuple[tuple[str, str], ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, label in [*phrases, (_SPDX_TAG, None)]:
        pattern = _join_and_pad(_WORD.findall(phrase.encode().lower()))
        automaton.add_word(pattern, (phrase, label, pattern.count(" ")))
    automaton.make_automaton()
    return automaton


def _join_and_pad(words: list[bytes]) -> str:
    return f" {b' '.join(words).decode('latin-1')} "


def _find_phrase_matches(
    words: list[bytes], automaton: ahocorasick.Automaton
) -> Iterator[tuple[int, str, str | None]]:
    line = _join_and_pad(words)
    offset = 0
    spaces_seen = 0
    for end_index, (phrase, label, pattern_spaces) in automaton.iter(line):
        spaces_seen += line.count(" ", offset, end_index + 1)
        offset = end_index + 1
        yield spaces_seen - pattern_spaces, phrase, label


def _scan(text: bytes, automaton: ahocorasick.Automaton) -> tuple:
    text = text.lower()
    words = text.translate(_NON_WORD_TO_SPACE).split()
    matches = sorted(_find_phrase_matches(words, automaton))
    notices = [match for match in matches if match[2]]
    labels = {label for _, _, label in notices}
    tags = []
    tagged_positions = set()

    if len(notices) < len(matches):
        word_ends = [word.end() for word in _WORD.finditer(text)]
        for tag_start in (position for position, _, label in matches if not label):
            tag_end = tag_start + len(_SPDX_TAG.split())
            expression, tag_labels, restriction = evaluate(
                _SPDX_EXPRESSION.match(text, word_ends[tag_end - 1])[1].decode()
            )
            tags.append((tag_start, expression, restriction))
            tagged_positions.update(
                range(tag_end, tag_end + len(_WORD.findall(expression.encode())))
            )
            labels |= tag_labels

    # When phrases end at the same word, as the LGPL and GPL names do, only the longest is scored.
    untagged = [
        notice for notice in reversed(notices) if notice[0] not in tagged_positions
    ]
    label_by_end = {
        position + len(phrase.split()): label for position, phrase, label in untagged
    }
    restrictions = [restriction for _, _, restriction in tags]
    restrictions += [
        RESTRICTIONS.get(label, NO_GRANT) for label in label_by_end.values()
    ]
    return len(words), notices, tags, sorted(labels), max(restrictions, default=FREE)
