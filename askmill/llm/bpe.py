"""Byte-pair encoding by dynamic programming over prefixes (van Antwerpen and Neubeck, 2024).

A token sequence is a valid encoding if and only if every adjacent pair is *compatible*: encoding their
concatenation yields the same two tokens. Each prefix of a word therefore has exactly one possible last
token: the suffix that is compatible with the last token of the preceding prefix. An Aho-Corasick
automaton over the vocabulary finds the tokens that are suffixes of each prefix, and backtracking
through the stored last tokens recovers the encoding. This runs in linear time, even for very long words.

Ids are stored in ``token_ids`` as little-endian uint32 values packed into one binary value, the layout
that training data loaders memory-map. All three operators run in a single pass without a shuffle.
"""

import json
import math
import struct
from collections.abc import Iterable, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.llm.texts import map_texts, sanitise_text
from askmill.llm.tokenizer_files import (
    PieceCache,
    PreTokenizer,
    TokenizerFile,
    encode_byte_level,
    decode_byte_level,
)

ID_BYTES = 4
# Code point offset added to a word's last character when the vocabulary uses an end-of-word suffix.
_WORD_END_SHIFT = 0x200
_PAIR_CACHE_SIZE = 2**17


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens`` and ``token_ids``, without truncating or adding tokens.

    Special token strings in the text are encoded as those tokens. Null or empty text yields no tokens.
    Rows with null ids and duplicate rows are encoded normally, and extra columns are ignored.
    """
    tokenizer = TokenizerFile.open(docs.sparkSession, tokenizer_path)

    def encode(text: str) -> tuple[int, bytes]:
        ids = _load_codec(tokenizer).encode(text)
        return len(ids) // ID_BYTES, ids

    return map_texts(docs, sanitise_text(), encode, "n_tokens long, token_ids binary")


def decode_documents(encoded_docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``token_ids``, including special tokens, and return ``doc_id`` and ``text``.

    Null ``token_ids`` decode to an empty string, and out-of-vocabulary ids are skipped.
    """
    tokenizer = TokenizerFile.open(encoded_docs.sparkSession, tokenizer_path)
    ids = F.coalesce("token_ids", F.lit(b""))
    return map_texts(
        encoded_docs,
        ids,
        lambda packed: (_load_codec(tokenizer).decode(packed),),
        "text string",
    )


def round_trip_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return the ``encode_documents`` columns plus the ``decoded`` text, to reveal lossy tokenization."""
    tokenizer = TokenizerFile.open(docs.sparkSession, tokenizer_path)

    def round_trip(text: str) -> tuple[int, bytes, str]:
        codec = _load_codec(tokenizer)
        ids = codec.encode(text)
        return len(ids) // ID_BYTES, ids, codec.decode(ids)

    return map_texts(
        docs,
        sanitise_text(),
        round_trip,
        "n_tokens long, token_ids binary, decoded string",
    )


class MergeTable:
    """Encodes words using BPE merge rules. Tokens are indexed by rank: the base alphabet, then the merges."""

    def __init__(self, alphabet: Iterable[str], merges: Sequence[Sequence[str]]):
        self.tokens = list(alphabet)
        self._letters = len(self.tokens)
        self._halves: list[tuple[int, int] | None] = [None] * self._letters
        self._merged: dict[tuple[int, int], int] = {}
        ranks = {char: rank for rank, char in enumerate(self.tokens)}
        seen_tokens = set(ranks)
        for left, right in merges:
            if left not in seen_tokens or right not in seen_tokens:
                raise ValueError(
                    f"The merge of {left!r} and {right!r} precedes the merge of its parts."
                )
            seen_tokens.add(left + right)
            pair = ranks.get(left), ranks.get(right)
            # Skip unreachable merges, whose two tokens can never be adjacent after earlier merges.
            if None not in pair and self._test_pair(*pair):
                ranks[left + right] = self._merged[pair] = len(self.tokens)
                self.tokens.append(left + right)
                self._halves.append(pair)

        self._suffixes = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._suffixes.add_word(token, (rank, len(token)))
        self._suffixes.make_automaton()
        self._is_compatible = lru_cache(_PAIR_CACHE_SIZE)(self._test_pair)

    def encode(self, word: str) -> list[int]:
        """Encode a word as token ranks. Every character must be in the base alphabet."""
        is_compatible = self._is_compatible
        last_tokens = []
        prefix_end = -1
        for end, (token, length) in self._suffixes.iter(word):
            if end > prefix_end and (
                length > end or is_compatible(last_tokens[end - length], token)
            ):
                last_tokens.append(token)
                prefix_end = end

        reversed_tokens = []
        while prefix_end >= 0:
            reversed_tokens.append(last_tokens[prefix_end])
            prefix_end -= len(self.tokens[last_tokens[prefix_end]])
        return reversed_tokens[::-1]

    def _test_pair(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary takes priority, undoing merges in reverse rank order."""
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if left < self._letters and right < self._letters:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                # Equal-rank merges apply left to right, so here the cross-boundary merge wins a tie.
                rank_limit = right + 1
                right = self._halves[right][0]
        return False


class Codec:
    """Byte-level BPE encoder and decoder, with support for an optional end-of-word suffix."""

    def __init__(self, definition: dict):
        model = definition["model"]
        decoder = (definition["decoder"] or {}).get("type")
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if (
            model["type"] != "BPE"
            or any(map(model.get, unsupported_options))
            or decoder not in (None, "ByteLevel")
        ):
            raise NotImplementedError(
                "Only plain byte-level BPE tokenizers are supported."
            )
        self._splitter = PreTokenizer(definition)
        self._word_end = model.get("end_of_word_suffix")
        self._joins_bytes = decoder == "ByteLevel"

        token_to_id = {
            self._letters(token): token_id for token, token_id in model["vocab"].items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [(left, self._letters(right)) for left, right in pairs]
        self._table = MergeTable(
            (token for token in token_to_id if len(token) == 1), merges
        )
        self._packed_ids = [
            struct.pack("<I", token_to_id[token]) for token in self._table.tokens
        ]
        self._encoded = PieceCache(self._encode_piece)

        added_ids = self._splitter.added_ids
        vocab = model["vocab"] | {
            encode_byte_level(token) if self._joins_bytes else token: added_ids[token]
            for token in added_ids
        }
        # The last entry is a sentinel for all out-of-range ids.
        self._names = np.full(max(vocab.values()) + 2, None)
        self._names[list(vocab.values())] = list(vocab)

    def encode(self, text: str) -> bytes:
        """Encode text as packed token ids."""
        packed = []
        for index, section in enumerate(self._splitter.sections(text)):
            if index % 2:
                packed.append(struct.pack("<I", self._splitter.added_ids[section]))
            else:
                packed += map(self._encoded.__getitem__, self._splitter.pieces(section))
        return b"".join(packed)

    def decode(self, packed: bytes) -> str:
        """Decode packed token ids to text. Tokens are joined with spaces if the tokenizer has no decoder."""
        tokens = filter(
            None, self._names.take(np.frombuffer(packed, "<u4"), mode="clip").tolist()
        )
        return (
            decode_byte_level("".join(tokens)).decode(errors="replace")
            if self._joins_bytes
            else " ".join(tokens)
        )

    def _encode_piece(self, piece: str) -> bytes:
        word = (
            _mark_word_end(encode_byte_level(piece))
            if self._word_end
            else encode_byte_level(piece)
        )
        return b"".join([self._packed_ids[rank] for rank in self._table.encode(word)])

    def _letters(self, token: str) -> str:
        if self._word_end and token.endswith(self._word_end):
            return _mark_word_end(token.removesuffix(self._word_end))
        return token


def _mark_word_end(chars: str) -> str:
    return chars[:-1] + chr(ord(chars[-1]) + _WORD_END_SHIFT)


@lru_cache(maxsize=1)
def _load_codec(tokenizer: TokenizerFile) -> Codec:
    return Codec(json.loads(tokenizer.definition.value))
