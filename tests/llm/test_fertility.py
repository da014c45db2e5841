"""Tests for word counts against a Python reference, and for tokenizer fertility bands. Garbled texts are synthetic."""

import base64
import math
import random
import re
from collections import Counter

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from billfold.llm.fertility import apply_fertility_rules
from billfold.llm.queries import (
    FERTILITY_VOCABULARIES,
    PIECE_MODEL,
    fertility_verdicts,
    read_table,
)
from billfold.llm.text_statistics import TextStatistics
from billfold.llm.vocabularies import load_vocabulary, tokenizer_path
from tests.building import collect_dicts, values
from tests.llm.corpus import (
    get_column_ordered_by_id,
    make_document,
    create_documents_df,
    create_documents_from_texts,
    generate_text,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_text_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


TEXT_FRAGMENTS = st.sampled_from(
    ["a ", "a a a ", "b ", "a", "\n", "\r", "\x1c", "\xa0", "#", "😀"]
)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=30).map("".join), min_size=1, max_size=4)
)
def test_batched_text_counts_match_reference(texts):
    counts = TextStatistics(texts).counts()
    for i, text in enumerate(texts):
        assert {
            name: column[i] for name, column in counts.items()
        } == reference_text_counts(text)


def test_fertility_metrics_match_tokenizer_output(spark):
    path = tokenizer_path(PIECE_MODEL)
    text = "the cat 𓀀 and the other cat"
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    tokens = model.encode(text)
    entropy = -sum(
        count / len(tokens) * math.log2(count / len(tokens))
        for count in Counter(tokens).values()
    )
    result_df = apply_fertility_rules(
        create_documents_from_texts(spark, [None, text]), [path]
    )
    assert values(
        result_df, "chars_per_token", "fallback_share", "token_entropy", "kept"
    ) == [
        (0, 0, 0, False),
        pytest.approx(
            (
                len(text) / len(tokens),
                4 / len(tokens),
                entropy / math.log2(len(tokens)),
                False,
            )
        ),
    ]


def test_rank_vocabulary_flags_byte_fallback_and_handles_long_whitespace_runs():
    vocabulary = load_vocabulary(tokenizer_path(FERTILITY_VOCABULARIES[1]))
    assert vocabulary.is_fallback[vocabulary.encode("𓀀")].all()
    assert not vocabulary.is_fallback[
        vocabulary.encode("<|endoftext|>" + " " * 1_200_000 + "é")
    ].any()


def test_bands_are_per_language_with_script_fallback(spark):
    baseline_rows = [
        make_document(None, generate_text(seed, 200, lang), lang)
        for seed in range(60)
        for lang in ("aa", "cc")
    ]
    rng = random.Random(0)
    cases = [
        (generate_text("fine", 200), "aa"),
        (generate_text("fine", 12), "aa"),
        (generate_text("fine", 200, "cc"), "rare"),
        (
            " ".join(base64.b64encode(rng.randbytes(30)).decode() for _ in range(50)),
            "aa",
        ),
        (
            " ".join(
                word + rng.choice("𓀀𓀁𓀂") for word in generate_text("bytes", 200).split()
            ),
            None,
        ),
        (" ".join("".join(rng.choices("אבגדהוז", k=5)) for _ in range(50)), None),
        (generate_text("fine", 9), "aa"),
    ]
    docs = create_documents_df(
        spark,
        baseline_rows
        + [make_document(doc_id, *case) for doc_id, case in enumerate(cases)],
    )
    result_df = apply_fertility_rules(
        docs, list(map(tokenizer_path, FERTILITY_VOCABULARIES))
    )
    rows = values(result_df, "doc_id", "band", "kept", "outside")
    assert [row[1:3] for row in rows[: len(cases)]] == [
        ("lang:aa", True),
        ("lang:aa", True),
        ("script:CYRILLIC", True),
        ("lang:aa", False),
        ("script:LATIN", False),
        (None, True),
        ("lang:aa", False),
    ]
    assert rows[3][3] == ["chars_per_token"] and "fallback_share" in rows[4][3]
    assert all(kept for _, _, kept, _ in rows[len(cases) :])


def test_fertility_results_match_reference_and_labels_on_sample_data(spark, sample_dir):
    texts = get_column_ordered_by_id(read_table(spark, sample_dir, "documents"), "text")
    quality_by_id = dict(
        values(read_table(spark, sample_dir, "labels"), "doc_id", "quality")
    )
    confusion_matrix = Counter()
    for row in collect_dicts(fertility_verdicts(spark, sample_dir)):
        counts = reference_text_counts(texts[row["doc_id"]])
        assert counts.items() <= row.items()
        assert row["base_failed"] == (
            counts["n_words"] < 10 or 5 * counts["n_repeat_words"] > counts["n_words"]
        )
        if not row["base_failed"]:
            confusion_matrix[quality_by_id.get(row["doc_id"]), row["kept"]] += 1
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, False] > 0
    )
