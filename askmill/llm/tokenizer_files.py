"""Load ``tokenizers`` JSON files and pre-tokenize text into the pieces that the model encodes."""

import hashlib
import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache
from pathlib import Path

import regex
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

# The split pattern of the standard byte-level pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_TO_CODEPOINT = {
    byte: 0x100 + offset
    for offset, byte in enumerate(sorted({*range(0x100)} - _PRINTABLE_BYTES))
}
_BYTE_TO_CHAR = "".join(
    chr(_BYTE_TO_CODEPOINT.get(byte, byte)) for byte in range(0x100)
)
_CODEPOINT_TO_BYTE = {codepoint: byte for byte, codepoint in _BYTE_TO_CODEPOINT.items()}

_NON_LATIN = re.compile(r"[^\x00-ɏ]")
_IRREGULAR_WHITESPACE = regex.compile(r"[^\S ]\s*| \s+")
_WHITESPACE_NORMALISER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_LOWERCASE_NORMALISER = {"type": "Lowercase"}
_NFC_NORMALISER = {"type": "NFC"}


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder of {name}, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)


def encode_byte_level(piece: str) -> str:
    """Encode text in the byte-level alphabet, using one character per UTF-8 byte."""
    return piece.encode().decode("latin-1").translate(_BYTE_TO_CHAR)


def decode_byte_level(encoded: str) -> bytes:
    """Decode a string in the byte-level alphabet back to raw bytes."""
    return encoded.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer definition, broadcast once. Its size depends on the vocabulary, not the corpus.

    ``version`` is a digest of the file contents and the ``tokenizers`` library version.
    """

    version: str
    definition: Broadcast = field(compare=False)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenizerFile":
        """Read a tokenizer file on the driver and broadcast it, so executors need no local copy."""
        definition = Path(path).read_text(encoding="utf-8")
        version = hashlib.sha256(
            f"{tokenizers.__version__}\n{definition}".encode()
        ).hexdigest()
        return cls(version, spark.sparkContext.broadcast(definition))


class PieceCache(dict):
    """A bounded cache that memoises a function for short pieces and is cleared when full."""

    _MOST_PIECES, _LONGEST_PIECE = 650_000, 48

    def __init__(self, compute: Callable[[str], object]):
        super().__init__()
        self._compute = compute

    def __missing__(self, piece: str):
        result = self._compute(piece)
        if len(piece) <= self._LONGEST_PIECE:
            if len(self) >= self._MOST_PIECES:
                self.clear()
            self[piece] = result
        return result


class PreTokenizer:
    """Normalises and splits text exactly as a byte-level tokenizer does, but several times faster.

    The ``tokenizers`` library tracks the offset of every character, which costs more than encoding.
    This class uses plain string functions, falling back to the library for characters on which
    their Unicode tables may differ. Raises ``NotImplementedError`` for unsupported tokenizers.
    """

    def __init__(self, definition: dict):
        self._normal_forms = _get_steps(definition["normalizer"], "normalizers")
        added_tokens = definition["added_tokens"]
        if any(
            step not in (_NFC_NORMALISER, _WHITESPACE_NORMALISER, _LOWERCASE_NORMALISER)
            for step in self._normal_forms
        ):
            raise NotImplementedError(
                f"Unsupported normalizer: {definition['normalizer']}"
            )
        if any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise NotImplementedError(
                "Added tokens must match the raw text as they are."
            )
        self._pattern = regex.compile(
            _get_split_pattern(_get_steps(definition["pre_tokenizer"], "pretokenizers"))
        )
        self.added_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self.added_ids, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        empty_model_config = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._library = tokenizers.Tokenizer.from_str(
            json.dumps(definition | empty_model_config)
        )
        self._is_split_alike = cache(self._probe)

    def sections(self, text: str) -> list[str]:
        """Split on added tokens, returning regular text at even indices and added tokens at odd ones."""
        return self._added.split(text)

    def pieces(self, section: str) -> list[str]:
        """Normalise a section of regular text and split it into pieces. Tokens never span pieces."""
        if _NON_LATIN.search(section):
            if self._normal_forms:
                section = self._library.normalizer.normalize_str(section)
            if not all(map(self._is_split_alike, set(section))):
                return self._library_pieces(section)
        else:
            # Latin text without combining marks is already in NFC.
            if _WHITESPACE_NORMALISER in self._normal_forms:
                section = _IRREGULAR_WHITESPACE.sub(" ", section)
            if _LOWERCASE_NORMALISER in self._normal_forms:
                section = section.lower()
        return self._pattern.findall(section)

    def _library_pieces(self, section: str) -> list[str]:
        pre_tokens = self._library.pre_tokenizer.pre_tokenize_str(section)
        return [decode_byte_level(encoded).decode() for encoded, _ in pre_tokens]

    def _probe(self, character: str) -> bool:
        probe_text = f"a{character}1{character}!{character} {character}{character}"
        return self._pattern.findall(probe_text) == self._library_pieces(probe_text)


def _get_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


def _get_split_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return pattern
    raise NotImplementedError(f"Unsupported pre-tokenizer: {steps}")
