"""End-to-end tests for the pipeline from raw documents to training shards."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from billfold.session import materialize
from tests.building import make_arrow_table, values
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_document,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)


def write_benchmark(data_dir, *texts):
    items = ({"item_id": item_id, "text": text} for item_id, text in enumerate(texts))
    pq.write_table(
        make_arrow_table("item_id bigint, text string", items),
        data_dir / "benchmark.parquet",
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    question = generate_text("question", 15)
    write_benchmark(tmp_path, question)
    clean_rows = [
        make_document(1000 + n, generate_text(n, 300, lang), lang, f"s{n % 3}")
        for n, lang in enumerate(["aa", "bb"] * 40)
    ]
    bad_rows = [
        make_document(2000, "これは何語ですか", None),
        make_document(2001, clean_rows[0]["text"]),
        make_document(2002, clean_rows[1]["text"] + " ein", "bb"),
        make_document(2003, f"{generate_text('host', 80)} {question.upper()}"),
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, [*clean_rows, *bad_rows, *EDGE_CASE_ROWS]),
        "size",
        "shard",
    )
    columns, counts_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, str(tmp_path)))
        counts_by_stage[name] = Counter(doc_id for (doc_id,) in values(docs, "doc_id"))

    remaining_bad_ids = [
        [doc_id for doc_id in range(2000, 2004) if doc_counts[doc_id]]
        for doc_counts in counts_by_stage.values()
    ]
    assert remaining_bad_ids == [[2001, 2002, 2003], [2003], [], [], []]
    assert not any(counts_by_stage["language_id"][doc_id] for doc_id in (0, 1, 2, 4))
    assert (
        counts_by_stage["language_id"][100],
        counts_by_stage["near_dedup"][100],
    ) == (4, 2)
    assert all(
        counts_by_stage["decontamination"][row["doc_id"]] == 1 for row in clean_rows
    )
    assert (
        counts_by_stage["mixing"].keys() <= counts_by_stage["decontamination"].keys()
        and max(counts_by_stage["mixing"].values()) > 1
    )
    assert counts_by_stage["sharding"] == counts_by_stage["mixing"]
    assert (
        len(set(values(docs, "shard", "slot"))) == counts_by_stage["sharding"].total()
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    write_benchmark(tmp_path)
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, []), tmp_path / "documents.parquet"
    )
    sharded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert sharded_df.columns[-3:] == ["size", "shard", "slot"] and sharded_df.isEmpty()
