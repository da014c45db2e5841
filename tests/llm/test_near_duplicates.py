"""Tests for DartMinHash signatures, and for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from billfold.llm import near_duplicates, queries
from billfold.llm.darts import NO_DART, dart_signatures, shingle_bags
from billfold.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from billfold.llm.statements import NEAR_DUPLICATE_CLASSES_SQL
from billfold.llm.texts import Bags
from billfold.operators import relations
from tests.building import values
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import (
    get_column_ordered_by_id,
    make_document,
    create_documents_df,
    create_documents_from_texts,
    generate_text,
    add_conflicting_columns,
)


def brute_force_clusters(texts):
    bags = []
    for text in texts:
        words = (text or "").lower().split()
        bags.append(
            Counter(
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, 1))
                if words
            )
        )
    cluster_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        intersection_size = (bags[i] & bags[j]).total()
        union_size = (bags[i] | bags[j]).total()
        if (texts[i] or "") == (
            texts[j] or ""
        ) or 5 * intersection_size >= 4 * union_size > 0:
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([90, 1], [30, 1]),
        ([0.3, 2.5, 0.1], [0.9, 1.5, 0]),
        ([1] * 40_000, [1] * 30_000 + [0] * 10_000),
    ],
)
def test_signature_collision_rate_matches_weighted_jaccard_similarity(one, other):
    weights = np.array([one, other], float)
    bag_indices, elements = np.nonzero(weights)
    signatures = dart_signatures(
        Bags(
            2, bag_indices, elements.astype(np.uint64), weights[bag_indices, elements]
        ),
        3000,
    )
    expected = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(expected, abs=0.03)


def test_signatures_are_fully_populated_and_independent_of_batching():
    texts = ["", "one", *(generate_text(seed, 7 * seed) for seed in range(1, 30))]
    batch_signatures = dart_signatures(shingle_bags(texts, 5), 125)
    assert np.array_equal(
        batch_signatures,
        [dart_signatures(shingle_bags([text], 5), 125)[0] for text in texts],
    )
    assert (batch_signatures[0] == NO_DART).all() and (
        batch_signatures[1:] != NO_DART
    ).all()


def test_clusters_near_threshold_match_brute_force_with_small_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_BLOCK_BYTES", (2_000, 6_000))
    story_words = generate_text("story", 400).split()
    shared_prefix = generate_text("passage", 70)
    texts = [
        *(None, "", " ", "two words", "Two\twords", "two other words"),
        # One pair exactly at the similarity threshold and one just below it.
        *(
            generate_text("at", 44),
            generate_text("at", 54),
            generate_text("below", 44),
            generate_text("below", 55),
        ),
        *(
            apply_random_edits(generate_text("loose", 100), seed, 1 + seed % 3)
            for seed in range(50)
        ),
        *(
            apply_random_edits(generate_text("tight", 300), seed, 1)
            for seed in range(30)
        ),
        *(" ".join(story_words[start : start + 100]) for start in range(0, 300, 8)),
        *(f"{shared_prefix} {generate_text(seed, 3 + seed)}" for seed in range(40)),
        *("spam " * num_words for num_words in (20, 23, 27, 32, 60, 70, 200)),
        *[generate_text("copied", 50)] * 20,
    ]
    random.Random(0).shuffle(texts)
    assert get_column_ordered_by_id(
        cluster_near_duplicates(create_documents_from_texts(spark, texts)), "class_id"
    ) == brute_force_clusters(texts)


def test_zero_repeat_power_ignores_shingle_frequency():
    assert SimilarityConfig(repeat_power=0).bags(["spam " * 9]).weights.tolist() == [1]
    assert SimilarityConfig().bags(["spam " * 9]).weights.tolist() == [5]


def test_keeps_one_row_per_cluster_without_broadcast_hints(spark, monkeypatch):
    monkeypatch.setattr(relations, "MAX_BROADCAST_ROWS", 0)
    text = generate_text("kept", 200)
    other_text = generate_text("other", 50)
    rows = [
        make_document(None, text),
        *[make_document(5, apply_random_edits(text, 1, 1))] * 2,
        make_document(9, text),
        make_document(5, other_text),
    ]
    docs = add_conflicting_columns(
        create_documents_df(
            spark,
            [
                *rows,
                make_document(None, "no id"),
                make_document(8, None),
                make_document(7, ""),
            ],
        )
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(values(deduplicated_df, "doc_id", "text")) == Counter(
        [(5, apply_random_edits(text, 1, 1)), (5, other_text), (None, "no id"), (7, "")]
    )


def test_clusters_match_sql_on_sample_data(spark, sample_dir):
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir),
        run_sql(NEAR_DUPLICATE_CLASSES_SQL, sample_dir),
    )
