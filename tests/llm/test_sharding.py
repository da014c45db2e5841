"""Tests for k-d tree sharding, including comparison with a recursive reference implementation."""

import random
import zlib
from collections import Counter, defaultdict
from datetime import date

from billfold.llm.queries import document_shards, read_table
from billfold.llm.sharding import shard_documents, write_shards
from tests.building import make_df, collect_dicts, values
from tests.llm.corpus import (
    get_column_ordered_by_id,
    make_document,
    create_documents_df,
)


def reference_shard_assignments(rows, shard_ids, global_spans):
    """Map each doc_id to a shard by recursively sorting and splitting closest to the target byte count."""
    if len(shard_ids) == 1:
        return {row["doc_id"]: shard_ids[0] for row in rows}
    split_col = max(
        global_spans, key=lambda column: span(rows, column) / global_spans[column]
    )
    rows, num_left_shards = (
        sorted(rows, key=lambda row: row[split_col]),
        (len(shard_ids) + 1) // 2,
    )
    sizes = [len(row["text"]) + 8 for row in rows]
    target_bytes = sum(sizes) * num_left_shards // len(shard_ids)
    split_index = min(
        range(len(rows), -1, -1), key=lambda i: abs(sum(sizes[:i]) - target_bytes)
    )
    return reference_shard_assignments(
        rows[:split_index], shard_ids[:num_left_shards], global_spans
    ) | reference_shard_assignments(
        rows[split_index:], shard_ids[num_left_shards:], global_spans
    )


def span(rows, column):
    return max(row[column] for row in rows) - min(row[column] for row in rows)


def assert_shards_balanced_and_contiguous(rows, num_shards):
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row["shard"]].append(row)
    assert sorted(rows_by_shard) == list(range(num_shards))
    mean_shard_size = sum(row["size"] for row in rows) / num_shards
    max_row_size = max(row["size"] for row in rows)
    for shard_rows in rows_by_shard.values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        assert (
            abs(sum(row["size"] for row in shard_rows) - mean_shard_size)
            <= max_row_size
        )


def test_splits_at_exact_weighted_median_of_widest_dimension(spark):
    rng = random.Random(3)
    rows = [
        {
            "doc_id": n,
            "text": "x" * rng.randrange(200),
            "score": rng.gauss(0, 1) ** 3,
            "rank": rank,
        }
        for n, rank in enumerate(rng.sample(range(-(10**12), 10**12), 300))
    ]
    docs = make_df(spark, "doc_id bigint, text string, score double, rank bigint", rows)
    expected = reference_shard_assignments(
        rows, range(5), {column: span(rows, column) for column in ("score", "rank")}
    )
    assert (
        dict(
            values(
                shard_documents(docs, ["score", "rank"], shards=5), "doc_id", "shard"
            )
        )
        == expected
    )


def test_hot_key_is_split_to_target_bytes_regardless_of_partitioning(spark, tmp_path):
    rows = [make_document(n, "é" * 46) for n in range(120)]
    sharded_df = shard_documents(
        create_documents_df(spark, rows), ["source", "n_chars"], target_bytes=4_000
    )
    assert_shards_balanced_and_contiguous(collect_dicts(sharded_df), 3)
    rerun_df = shard_documents(
        create_documents_df(spark, rows[::-1]).repartition(5),
        ["source", "n_chars"],
        target_bytes=4_000,
    )
    write_shards(rerun_df, str(tmp_path / "shards"))
    assert values(
        spark.read.parquet(str(tmp_path / "shards")), *sharded_df.columns
    ) == values(sharded_df, "*")


def test_nulls_sort_first_and_duplicate_rows_share_a_shard(spark):
    rows = [{"day": day} for day in (None, None, date(1960, 1, 1), date(2024, 1, 1))]
    sharded_df = shard_documents(
        make_df(spark, "text string, day date", rows), ["day"], shards=4
    )
    assert values(sharded_df, "day", "size", "shard", "slot") == [
        (date(1960, 1, 1), 8, 2, 0),
        (date(2024, 1, 1), 8, 3, 0),
        (None, 8, 0, 0),
        (None, 8, 0, 1),
    ]


def test_heavily_duplicated_rows_are_split_across_balanced_shards(spark):
    rows = (
        [make_document(n, "x" * (n % 50)) for n in range(200)]
        + [make_document(7, "y" * 30)] * 211
        + [make_document(8, None)] * 9
    )
    docs = create_documents_df(spark, rows)
    sharded_df = shard_documents(docs, ["source", "n_chars"], shards=4)
    assert_shards_balanced_and_contiguous(collect_dicts(sharded_df), 4)
    assert Counter(sharded_df.select(*docs.columns).collect()) == Counter(
        docs.collect()
    )
    rerun_df = shard_documents(docs.repartition(5), ["source", "n_chars"], shards=4)
    assert Counter(rerun_df.collect()) == Counter(sharded_df.collect())


def test_shards_are_balanced_and_lossless_on_sample_data(spark, sample_dir):
    rows = collect_dicts(document_shards(spark, sample_dir))
    texts = get_column_ordered_by_id(read_table(spark, sample_dir, "documents"), "text")
    assert_shards_balanced_and_contiguous(rows, 24)
    assert sorted((row["doc_id"], row["size"], row["text_crc32"]) for row in rows) == [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in enumerate(texts)
    ]
