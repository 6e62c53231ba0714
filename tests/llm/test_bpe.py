"""Tests for chunked BPE encoding, compared with the tokenizers library on unchunked texts."""

import hashlib
import itertools
import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbcount.llm import bpe
from kerbcount.llm.queries import bpe_round_trip, resolve_tokenizer_file
from tests.llm.support import (
    assert_columns_preserved,
    corpus,
    edge_case_rows,
    query_documents,
    prose,
    sorted_rows,
    with_conflicting_columns,
)

FRAGMENTS = [*"  \n\t'se1.é😀Σİ́ 가", "the", "'ll", "ing", "<|endoftext|>", "<|"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def vocabulary(request):
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return (
        str(path),
        Tokenizer.from_file(str(path)),
        bpe.Codec(path.read_text(encoding="utf-8")),
    )


def reference_round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), st.data())
def test_assemble_matches_reference_for_any_chunk_boundaries(vocabulary, text, data):
    _, tokenizer, codec = vocabulary
    char_offsets = sorted(data.draw(st.sets(st.integers(0, len(text)))))
    byte_offsets = [len(text[:offset].encode()) for offset in char_offsets]
    raw = text.encode()
    chunks = [
        (start, end, codec.encode(raw[start:end]))
        for start, end in itertools.pairwise(byte_offsets)
    ]
    assert (
        memoryview(codec.assemble(raw, chunks)).cast("H").tolist()
        == reference_round_trip(tokenizer, text)[0]
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, *",;:!?ASÀíßЙр中×", "<|ENDOFTEXT|>"])).map(
        "".join
    )
)
def test_encode_matches_reference_for_uppercase_and_punctuation(vocabulary, text):
    _, tokenizer, codec = vocabulary
    assert (
        memoryview(codec.encode(text.encode())).cast("H").tolist()
        == reference_round_trip(tokenizer, text)[0]
    )


def test_encode_matches_reference_across_unicode_ranges(vocabulary):
    _, tokenizer, codec = vocabulary
    text = " ".join(
        f"e{chr(code_point)}" for code_point in [*range(0x500), *range(0x4DF0, 0xA010)]
    )
    assert (
        memoryview(codec.encode(text.encode())).cast("H").tolist()
        == reference_round_trip(tokenizer, text)[0]
    )


def test_word_cache_eviction_does_not_change_token_ids(vocabulary, monkeypatch):
    _, tokenizer, _ = vocabulary
    monkeypatch.setattr(bpe, "_REMEMBERED_WORDS", 16)
    text = prose("many words", 500).replace("a ", "a, ").replace(" b", " B") * 2
    ids = bpe.Codec(tokenizer.to_str()).encode(text.encode())
    assert (
        memoryview(ids).cast("H").tolist() == reference_round_trip(tokenizer, text)[0]
    )


def test_assemble_reuses_chunk_token_ids_except_at_boundaries(vocabulary):
    _, _, codec = vocabulary
    text = b"a b c dddd e f g MIDDLE h i j kkkk l m n"
    marked = text.replace(b"MIDDLE", b"marked")
    assert codec.assemble(text, [(8, 32, codec.encode(marked[8:32]))]) == codec.encode(
        marked
    )


def test_round_trip_handles_shared_passages_long_texts_and_edge_cases(
    spark, vocabulary
):
    path, tokenizer, _ = vocabulary
    passage = (
        prose("passage", 300).replace("a ", "'s\n\n").replace("b ", " <|endoftext|>  ")
    )
    texts = [f"{prose(i, i)}{passage[i:]}{prose(-i, 5)}" for i in range(30)]
    rows = [
        *enumerate([*texts, prose("long", 30_000), "無" * 5000, " " * 5000]),
        *edge_case_rows(100),
    ]
    encoded_df = bpe.encode(
        with_conflicting_columns(corpus(spark, rows)), path, chunk_bytes=64
    )
    actual = bpe.decode(encoded_df, path).select("doc_id", "ids", "decoded").collect()
    assert sorted_rows(actual) == sorted_rows(
        (i, *reference_round_trip(tokenizer, text)) for i, text in rows
    )
    assert_columns_preserved(encoded_df, ["ids"])


def test_decode_skips_null_and_out_of_range_ids(spark, vocabulary):
    path, tokenizer, _ = vocabulary
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([-1, 70, None, 10**6, 71],)], "ids array<int>"
    )
    decoded = [row.decoded for row in bpe.decode(ids_df.coalesce(1), path).collect()]
    assert decoded == ["", "", tokenizer.decode([70, 71])]


def test_codec_ignores_truncation_and_padding_config(vocabulary):
    path, _, codec = vocabulary
    tokenizer = Tokenizer.from_file(path)
    tokenizer.enable_truncation(2)
    tokenizer.enable_padding(length=50)
    assert bpe.Codec(tokenizer.to_str()).encode(b"a1b2c3 d") == codec.encode(
        b"a1b2c3 d"
    )


def test_empty_input_returns_no_rows(spark):
    encoded_df = bpe.encode(corpus(spark, []), resolve_tokenizer_file())
    assert bpe.decode(encoded_df, resolve_tokenizer_file()).collect() == []


def test_job_digests_match_reference(spark, sample_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_file())
    expected = []
    for row in query_documents(sample_dir, "FROM documents").to_pylist():
        ids, decoded = reference_round_trip(tokenizer, row["text"])
        hash_inputs = [" ".join(map(str, ids)), decoded]
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs]
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted_rows(bpe_round_trip(spark, sample_dir).collect()) == sorted_rows(
        expected
    )
