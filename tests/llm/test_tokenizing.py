"""Tests for BPE encoding, decoding and cached token counts, with the tokenizers library as the reference."""

import hashlib
import json
import struct
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from askmill.llm import jobs
from askmill.llm.bpe import Codec, MergeTable, decode_documents, encode_documents
from askmill.llm.token_counts import count_tokens
from askmill.llm.tokenizer_files import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_rows, plan_of, collect_rows, table

BYTES = jobs.COUNTING_TOKENIZER
WORDS = jobs.ENCODING_TOKENIZER
BOTH_TOKENIZERS = pytest.mark.parametrize("name", [BYTES, WORDS])
EDGE_CASE_FRAGMENTS = [
    *"aAsS'1 \n\t\x1c\x85\xa0.éΣİ̧́ 🙂",
    "'ll",
    "</w>",
    "<|endoftext|>",
    "<|startoftext|>",
    "the",
]


@cache
def library(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def codec(name):
    return Codec(json.loads(Path(get_tokenizer_path(name)).read_text(encoding="utf-8")))


def reference_token_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def decoded(name, ids):
    return library(name).decode(ids, skip_special_tokens=False)


def assert_matches_reference_tokenizer(name, text):
    ids = reference_token_ids(name, text)
    assert codec(name).encode(text) == packed(ids)
    assert codec(name).decode(packed(ids)) == decoded(name, ids)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=12),
    st.text("ab", max_size=25),
)
def test_prefix_based_encoding_matches_naive_bpe(merge_indices, word):
    tokens, merges = ["a", "b"], []
    for left, right in merge_indices:
        pair = tokens[left % len(tokens)], tokens[right % len(tokens)]
        if pair not in merges:
            merges.append(pair)
            tokens.append("".join(pair))
    parts = list(word)
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(zip(parts, parts[1:]))
        if pair in merges
    ]:
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    encoder = MergeTable("ab", merges)
    assert [encoder.tokens[rank] for rank in encoder.encode(word)] == parts


@BOTH_TOKENIZERS
@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=25
    ).map("".join)
)
def test_codec_matches_reference_on_arbitrary_text(name, text):
    assert_matches_reference_tokenizer(name, text)


@BOTH_TOKENIZERS
def test_codec_matches_reference_on_latin_and_recent_unicode_characters(name):
    for code_point in [
        *range(0x370),
        0x1C89,
        0xA7CB,
        0xA7CE,
        0x10D50,
        0x11DB0,
        0x16EA0,
        0x323B0,
    ]:
        assert_matches_reference_tokenizer(
            name, "A{0}b {0}{0} 1{0}'s{0}".format(chr(code_point))
        )


@BOTH_TOKENIZERS
def test_encodes_and_decodes_edge_case_rows(odd_docs, no_docs, name):
    path = get_tokenizer_path(name)
    expected = [
        (doc_id, reference_token_ids(name, text)) for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    encoded_df = encode_documents(odd_docs, path)
    assert "Exchange" not in plan_of(encoded_df)
    assert_rows(
        encoded_df, [(doc_id, len(ids), packed(ids)) for doc_id, ids in expected]
    )
    assert_rows(
        decode_documents(encoded_df, path),
        [(doc_id, decoded(name, ids)) for doc_id, ids in expected],
    )
    assert decode_documents(encode_documents(no_docs, path), path).isEmpty()


def test_decoding_null_out_of_vocabulary_and_truncated_ids_matches_reference(spark):
    id_sequences = [[64, 4_000_000, 65], reference_token_ids(BYTES, "🙂")[:1]]
    encoded_df = table(
        spark,
        "doc_id BIGINT, token_ids BINARY",
        [*enumerate(map(packed, id_sequences)), (2, None)],
    )
    expected = [
        *((doc_id, decoded(BYTES, ids)) for doc_id, ids in enumerate(id_sequences)),
        (2, ""),
    ]
    assert_rows(decode_documents(encoded_df, get_tokenizer_path(BYTES)), expected)


def test_token_jobs_match_reference_on_sample(spark, sample_folder):
    docs = pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    digests, counts = [], []
    for doc in docs:
        ids = reference_token_ids(WORDS, doc["text"])
        count = len(reference_token_ids(BYTES, doc["text"]))
        contents = packed(ids), decoded(WORDS, ids).encode()
        digests.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(content).hexdigest() for content in contents),
            )
        )
        counts.append((doc["doc_id"], len(doc["text"].encode()), count, count > 1024))
    assert_rows(jobs.token_digests(spark, sample_folder), digests)
    assert_rows(jobs.token_counts(spark, sample_folder), counts)


@pytest.mark.parametrize(
    "few_misses", [0, 100], ids=["shuffled misses", "broadcast misses"]
)
def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, odd_docs, tmp_path, few_misses
):
    def count_with_cache(docs_df):
        return count_tokens(
            docs_df, get_tokenizer_path(BYTES), str(tmp_path), few_misses=few_misses
        )

    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(reference_token_ids(BYTES, text)),
            False,
        )
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    num_distinct_texts = len({text or "" for _, text, _ in EDGE_CASE_ROWS})
    assert_rows(count_with_cache(odd_docs), expected)
    assert pq.read_table(tmp_path).num_rows == num_distinct_texts
    assert_rows(
        count_with_cache(documents(spark, [(1, "One"), (2, "One more")])),
        [(1, 3, 1, True), (2, 8, 2, False)],
    )
    assert pq.read_table(tmp_path).num_rows == num_distinct_texts + 1


def test_cache_is_keyed_by_tokenizer_version_and_tolerates_duplicate_entries(
    spark, tmp_path
):
    word_tokenizer = Tokenizer(models.WordLevel({"?": 0}, unk_token="?"))
    word_tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    word_tokenizer.enable_truncation(1)
    word_tokenizer.save(str(tmp_path / "words.json"))
    docs_df = documents(spark, [(1, "Hello, world!")])
    cache_dir = tmp_path / "cache"
    assert collect_rows(
        count_tokens(docs_df, get_tokenizer_path(BYTES), str(cache_dir))
    ) == [(1, 13, 4, False)]
    assert collect_rows(
        count_tokens(docs_df, str(tmp_path / "words.json"), str(cache_dir))
    ) == [(1, 13, 2, False)]
    for part_file in list(cache_dir.rglob("part-*.parquet")):
        part_file.with_stem(f"{part_file.stem}-again").write_bytes(
            part_file.read_bytes()
        )
    assert collect_rows(
        count_tokens(docs_df, get_tokenizer_path(BYTES), str(cache_dir))
    ) == [(1, 13, 4, True)]


def test_count_tokens_replaces_invalid_utf8_and_handles_empty_input(
    spark, no_docs, tmp_path
):
    invalid_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xff").cast("string").alias("text")
    )
    counts_df = count_tokens(invalid_df, get_tokenizer_path(BYTES), str(tmp_path))
    assert collect_rows(counts_df) == [
        (0, 4, len(reference_token_ids(BYTES, "a�")), False)
    ]
    assert count_tokens(
        no_docs, get_tokenizer_path(BYTES), str(tmp_path / "new")
    ).isEmpty()
