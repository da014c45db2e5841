"""Tests for per-source targets, tree-based quota splitting and source mixing."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from billfold.llm.mixing import (
    MixConfig,
    hypergeometric_draw,
    mix_sources,
    plan_mix,
    compute_source_targets,
    split_quotas,
)
from billfold.llm.queries import read_table, rotating_weights, source_mix
from tests.building import collect_dicts, values
from tests.llm.corpus import (
    get_column_ordered_by_id,
    make_document,
    create_documents_df,
    generate_text,
)


def test_source_targets_redistribute_shortfall_until_feasible():
    sizes = {"a": 1000, "b": 10, "c": 150, "d": 0, None: 840}
    assert compute_source_targets(sizes, MixConfig(rotating_weights)) == pytest.approx(
        {"a": 1520 / 3, "b": 30, "c": 450, "d": 0, None: 3040 / 3}
    )
    assert compute_source_targets(sizes, MixConfig({"b": 1, "gone": 5})) == {
        "a": 0,
        "b": 30,
        "c": 0,
        "d": 0,
        None: 0,
    }
    with pytest.raises(ValueError, match="negative"):
        compute_source_targets(sizes, MixConfig({"a": -1}))


def test_draws_have_hypergeometric_mean_and_variance():
    rng = np.random.default_rng(1)
    quotas = np.array([50, 0, 30, 20])
    draws = np.array([hypergeometric_draw(quotas, 40, rng) for _ in range(4000)])
    proportions = quotas / 100
    assert set(draws.sum(axis=1)) == {40}
    assert draws.mean(axis=0) == pytest.approx(40 * proportions, rel=0.02)
    assert draws.var(axis=0) == pytest.approx(
        40 * proportions * (1 - proportions) * 60 / 99, rel=0.08
    )


@pytest.mark.parametrize(
    "quotas", [[], [0], [1, 2], [700, 0, 31], [3 * 10**10, 10**9, 5]]
)
def test_split_quotas_preserves_totals_and_balances_shards(quotas):
    blocks = split_quotas(np.array(quotas, np.int64), range(7), seed=0)
    assert blocks.sum(axis=0).tolist() == quotas and (blocks >= 0).all()
    assert np.ptp(blocks.sum(axis=1)) <= 1


def test_shards_meet_quotas_with_disjoint_shuffled_blocks(spark):
    rows = [
        make_document(n, generate_text(n, 8), source="hot" if n < 240 else "rare")
        for n in range(300)
    ]
    config = MixConfig({"hot": 1, "rare": 1}, shards=5, block_words=8)
    mixed_rows = collect_dicts(mix_sources(create_documents_df(spark, rows), config))
    shard_source_counts = Counter((row["shard"], row["source"]) for row in mixed_rows)
    quotas = split_quotas(np.array([150, 150]), range(5), config.seed)
    assert [
        [shard_source_counts[shard, "hot"], shard_source_counts[shard, "rare"]]
        for shard in range(5)
    ] == quotas.tolist()
    assert len({(row["doc_id"], row["epoch"]) for row in mixed_rows}) == 300
    doc_counts = Counter(row["doc_id"] for row in mixed_rows)
    assert {doc_counts[n] for n in range(240)} == {0, 1} and {
        doc_counts[n] for n in range(240, 300)
    } == {2, 3}
    assert all(row["text"] == rows[row["doc_id"]]["text"] for row in mixed_rows)
    positions = [(row["shard"], row["position"]) for row in mixed_rows]
    assert positions == sorted(positions)
    assert (
        collect_dicts(
            mix_sources(create_documents_df(spark, rows[::-1]).repartition(5), config)
        )
        == mixed_rows
    )


def test_samples_duplicate_rows_separately_and_skips_blank_texts(spark):
    rows = [
        *[make_document(1, "two words", source=None)] * 10,
        make_document(2, None, source=None),
        make_document(3, " "),
    ]
    plan_df = plan_mix(
        create_documents_df(spark, rows), MixConfig({None: 1, "web": 1}, scale=0.5)
    )
    placement_counts = values(plan_df.selectExpr("doc_id", "size(placements)"), "*")
    assert placement_counts == [*[(1, 0)] * 5, *[(1, 1)] * 5, (2, 0), (3, 0)]


def test_heavily_duplicated_rows_are_shuffled_as_distinct_documents(spark):
    rows = [make_document(1, "two words")] * 150 + [
        make_document(n, "other words") for n in range(2, 152)
    ]
    config = MixConfig({"web": 1}, shards=3, block_words=2)
    mixed_rows = collect_dicts(mix_sources(create_documents_df(spark, rows), config))
    assert Counter(row["doc_id"] for row in mixed_rows) == Counter(
        row["doc_id"] for row in rows
    )
    assert len({row["position"] for row in mixed_rows}) == 300
    assert (
        collect_dicts(
            mix_sources(create_documents_df(spark, rows[::-1]).repartition(5), config)
        )
        == mixed_rows
    )


def test_source_totals_are_within_half_a_document_of_target_on_sample_data(
    spark, sample_dir
):
    docs = read_table(spark, sample_dir, "documents")
    sources = get_column_ordered_by_id(docs, "source")
    texts = get_column_ordered_by_id(docs, "text")
    rows_by_source = defaultdict(list)
    for row in source_mix(spark, sample_dir).collect():
        assert (
            row.size == len(texts[row.doc_id].encode().split())
            and row.taken <= 3 * row.size
        )
        rows_by_source[sources[row.doc_id]].append(row)
    for rows in rows_by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )
    first_rows = [rows[0] for _, rows in sorted(rows_by_source.items())]
    assert sum(row.target for row in first_rows) == pytest.approx(
        sum(row.source_size for row in first_rows)
    )
    assert [
        row.target / first_rows[0].target for row in first_rows[:4]
    ] == pytest.approx([1, 2, 3, 1])
