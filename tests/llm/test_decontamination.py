"""Tests for benchmark contamination detection. The questions and answers are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from billfold.llm.automaton import WordAutomaton
from billfold.llm.decontamination import drop_contaminated, find_contamination
from billfold.llm.queries import benchmark_overlap
from billfold.llm.statements import BENCHMARK_OVERLAP_SQL
from billfold.llm.texts import run_offsets
from tests.building import make_df, collect_dicts, values
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import (
    get_column_ordered_by_id,
    create_documents_from_texts,
    generate_text,
)


def create_benchmark_df(spark, items):
    return make_df(
        spark,
        "item_id bigint, text string",
        ({"item_id": item_id, "text": text} for item_id, text in items),
    )


@settings(deadline=None, max_examples=200)
@given(
    patterns=st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=6), max_size=12),
    length=st.integers(0, 200),
    seed=st.integers(0, 100),
)
def test_automaton_finds_every_occurrence_once(patterns, length, seed):
    text = random.Random(seed).choices(range(4), [1, 9, 9, 3], k=length)
    pattern_lengths = np.array([len(pattern) for pattern in patterns], np.int64)
    automaton = WordAutomaton(
        np.array(sum(patterns, []), np.int64),
        run_offsets(pattern_lengths),
        pattern_lengths,
    )
    expected = {
        (start, start + len(pattern), state)
        for pattern, state in zip(patterns, automaton.accepting, strict=True)
        for start in range(length)
        if text[start : start + len(pattern)] == pattern
    }
    assert sorted(
        zip(*automaton.matches(np.array(text, np.int64)), strict=True)
    ) == sorted(expected)


def test_matches_do_not_cross_document_boundaries(spark):
    docs = create_documents_from_texts(
        spark, ["one two", "three", "one two", "", "three", "one two three"]
    ).coalesce(1)
    assert get_column_ordered_by_id(
        find_contamination(docs, create_benchmark_df(spark, [(1, "one two three")])),
        "n_hit",
    ) == [0, 0, 0, 0, 0, 3]


def test_passage_offsets_refer_to_original_text(spark):
    item = {"item_id": 7, "question": "Which Émile wrote it?", "answer": "the 2nd one"}
    benchmark_df = make_df(spark, "item_id int, question string, answer string", [item])
    text = f"😀 WHICH -- Émile\n\nwrote   it {generate_text(0, 50_000)} which émile wrote it; (The 2nd_ONE)! bathe 2nd one"
    (row,) = collect_dicts(
        find_contamination(
            create_documents_from_texts(spark, [text]),
            benchmark_df,
            ["question", "answer"],
        )
    )
    assert [text[passage["start"] : passage["end"]] for passage in row["passages"]] == [
        "WHICH -- Émile\n\nwrote   it",
        "The 2nd_ONE",
    ]
    assert (row["n_words"], row["n_hit"], row["items"]) == (50_015, 7, ["7"])


@pytest.mark.parametrize("automaton_bytes", [2**20, 60])
def test_overlapping_windows_match_brute_force_search(spark, automaton_bytes):
    rng = random.Random(2)
    items = [rng.choices("abc", k=rng.randrange(3, 8)) for _ in range(14)]
    texts = [rng.choices("abcd", k=rng.randrange(40)) for _ in range(60)]
    expected = []
    for doc_id, words in enumerate(texts):
        hits = [
            (str(item_id), range(doc_start, doc_start + min(len(item), 4)))
            for item_id, item in enumerate(items)
            for item_start in range(max(len(item) - 3, 1))
            for doc_start in range(len(words))
            if words[doc_start : doc_start + min(len(item), 4)]
            == item[item_start : item_start + 4]
        ]
        expected.append(
            (
                doc_id,
                len({word_index for _, span in hits for word_index in span}),
                sorted({item_id for item_id, _ in hits}),
            )
        )
    docs = create_documents_from_texts(spark, map(" ".join, texts))
    benchmark_df = create_benchmark_df(spark, enumerate(map(" ".join, items)))
    result_df = find_contamination(
        docs, benchmark_df, window=4, automaton_bytes=automaton_bytes
    )
    assert values(result_df, "doc_id", "n_hit", "items") == expected


def test_handles_edge_case_items_and_empty_benchmark(spark):
    docs = create_documents_from_texts(
        spark, [None, "", "no id", "twice and again", "clean"]
    )
    benchmark_df = create_benchmark_df(
        spark,
        [
            (1, None),
            (2, "?!"),
            (None, "no id"),
            (3, "twice"),
            (3, "twice"),
            (3, "again"),
        ],
    )
    assert values(
        find_contamination(docs, benchmark_df), "doc_id", "n_words", "n_hit", "items"
    ) == [
        (0, 0, 0, []),
        (1, 0, 0, []),
        (2, 2, 2, []),
        (3, 3, 2, ["3"]),
        (4, 1, 0, []),
    ]
    assert values(drop_contaminated(docs, benchmark_df), "doc_id") == [(0,), (1,), (4,)]
    assert values(
        drop_contaminated(docs, create_benchmark_df(spark, [])), "*"
    ) == values(docs, "*")


def test_benchmark_overlap_matches_sql_on_sample_data(spark, sample_dir):
    expected = run_sql(BENCHMARK_OVERLAP_SQL, sample_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_overlap(spark, sample_dir), expected)
