"""Tests for the count-only Viterbi search against two reference unigram tokenizers with the same vocabulary."""

import struct

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from billfold.llm.queries import PIECE_MODEL, read_table, token_counts
from billfold.llm.token_counts import UnigramCounter, WordCountCache, count_tokens
from billfold.llm.vocabularies import PieceVocabulary, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_column_ordered_by_id,
    create_documents_from_texts,
)

# Appending these bytes to a SentencePiece model file sets its type to unigram without changing other fields.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"


def make_unigram_tokenizer(scores, byte_fallback):
    min_score = min(scores.values())
    byte_pieces = [
        (f"<0x{byte:02X}>", min_score) for byte in range(256)
    ] * byte_fallback
    return Tokenizer(
        Unigram([("<unk>", min_score), *byte_pieces, *scores.items()], 0, byte_fallback)
    )


@pytest.fixture(scope="module")
def expected_count():
    path = tokenizer_path(PIECE_MODEL)
    normalize = sentencepiece.SentencePieceProcessor(model_file=str(path)).normalize
    tokenizer = make_unigram_tokenizer(PieceVocabulary(path).scores, byte_fallback=True)
    return lambda text: len(tokenizer.encode(normalize(text or "")))


@settings(deadline=None, max_examples=300)
@given(
    scores=st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    word=st.text("abé😀", max_size=14),
    byte_fallback=st.booleans(),
)
def test_counts_match_reference_with_tied_scores_and_unknown_characters(
    scores, word, byte_fallback
):
    expected = len(make_unigram_tokenizer(scores, byte_fallback).encode(word))
    assert UnigramCounter(scores, byte_fallback).count(word) == expected


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"a": -1.0, "b": -1.0, "cd": -1.0, "abc": -2.0, "d": -1.0}
    assert UnigramCounter(scores, byte_fallback=False).count("abcd") == 3


def test_cache_is_bounded_and_stores_only_short_words():
    cache = WordCountCache(
        UnigramCounter({"a": -1.0}, byte_fallback=False), capacity=10
    )
    assert [cache["a" * length] for length in range(200)] == list(range(200))
    assert 0 < len(cache) <= 10 and max(map(len, cache)) <= 32


def test_counts_match_sentencepiece_on_sample_data(spark, sample_dir, tmp_path):
    # SentencePiece sums in float32, so adding the BPE model's placeholder score of -1e9 would round away other scores.
    placeholder_bytes, replacement_bytes = (
        b"\x15" + struct.pack("<f", score) for score in (-1e9, -4e4)
    )
    path = tmp_path / "unigram.model"
    path.write_bytes(
        tokenizer_path(PIECE_MODEL)
        .read_bytes()
        .replace(placeholder_bytes, replacement_bytes)
        + UNIGRAM_MODEL_TYPE_BYTES
    )
    docs = read_table(spark, sample_dir, "documents")
    expected = sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(
        get_column_ordered_by_id(docs, "text")
    )
    assert get_column_ordered_by_id(count_tokens(docs, path), "n_tokens") == list(
        map(len, expected)
    )


def test_counts_match_reference_on_edge_case_texts(spark, expected_count):
    texts = [
        *EDGE_CASE_TEXTS,
        "  two   spaces ",
        " " * 40,
        "line\nbreak ▁mark",
        "𓀀𓀁 漢字",
    ]
    counts = get_column_ordered_by_id(
        count_tokens(
            create_documents_from_texts(spark, texts), tokenizer_path(PIECE_MODEL)
        ),
        "n_tokens",
    )
    assert counts == list(map(expected_count, texts)) and counts[:2] == [0, 0]


def test_counts_match_reference_on_sample_data(spark, sample_dir, expected_count):
    texts = get_column_ordered_by_id(read_table(spark, sample_dir, "documents"), "text")
    assert get_column_ordered_by_id(
        token_counts(spark, sample_dir), "n_tokens"
    ) == list(map(expected_count, texts))
