"""Edge-case tests for all operators: nulls, extreme texts, duplicate rows, column name conflicts and empty tables."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from billfold.llm.credentials import find_secrets
from billfold.llm.decontamination import find_contamination
from billfold.llm.fertility import apply_fertility_rules
from billfold.llm.language import (
    LanguageTrainingParams,
    fit_language_model,
    identify_language,
)
from billfold.llm.mixing import plan_mix
from billfold.llm.near_duplicates import cluster_near_duplicates
from billfold.llm.quality import fit_quality_model, score_quality
from billfold.llm.queries import FERTILITY_VOCABULARIES, PIECE_MODEL, MIX_CONFIG
from billfold.llm.sharding import shard_documents
from billfold.llm.token_counts import count_tokens
from billfold.llm.toxicity import fit_toxicity_model, score_toxicity
from billfold.llm.vocabularies import tokenizer_path
from tests.building import collect_dicts
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    create_documents_df,
    add_conflicting_columns,
)

# Operator name -> (operator, an output column that is never null).
OPERATORS = {
    "tokens": (
        lambda docs: count_tokens(docs, tokenizer_path(PIECE_MODEL)),
        "n_tokens",
    ),
    "mixing": (lambda docs: plan_mix(docs, MIX_CONFIG), "placements"),
    "sharding": (
        lambda docs: shard_documents(docs, ["source", "lang", "n_chars"], shards=3),
        "slot",
    ),
    "duplicates": (
        lambda docs: cluster_near_duplicates(docs).fillna({"class_id": -1}),
        "class_id",
    ),
    "toxicity": (
        lambda docs: score_toxicity(docs, fit_toxicity_model(docs, docs.limit(9), 0.1)),
        "score",
    ),
    "fertility": (
        lambda docs: apply_fertility_rules(
            docs, list(map(tokenizer_path, FERTILITY_VOCABULARIES))
        ),
        "kept",
    ),
    "secrets": (find_secrets, "secrets"),
    "quality": (
        lambda docs: score_quality(
            docs,
            fit_quality_model(docs, docs.withColumn("quality", col("n_chars") % 3)),
        ),
        "score",
    ),
    "contamination": (
        lambda docs: find_contamination(
            docs, docs.limit(7).withColumn("item_id", lit(1))
        ),
        "n_hit",
    ),
    "language": (
        lambda docs: identify_language(
            docs, fit_language_model(docs, LanguageTrainingParams(steps=50))
        ),
        "score",
    ),
}


def identity(row):
    return row["doc_id"], row["lang"], row["source"], row["n_chars"]


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_edge_case_rows_and_passthrough_columns(spark, name):
    operator, output_col = OPERATORS[name]
    rows = collect_dicts(
        operator(
            add_conflicting_columns(
                create_documents_df(spark, EDGE_CASE_ROWS), output_col.upper()
            )
        )
    )
    assert Counter(map(identity, rows)) == Counter(map(identity, EDGE_CASE_ROWS))
    for row in rows:
        assert [row[column] for column in CONFLICTING_COLUMN_NAMES] == list(
            CONFLICTING_COLUMN_NAMES
        )
        assert output_col.upper() not in row and row[output_col] is not None
        assert 0 <= row.get("score", 0) <= 1


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    operator, output_col = OPERATORS[name]
    result_df = operator(create_documents_df(spark, []))
    assert output_col in result_df.columns and result_df.collect() == []


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    docs = spark.sql("SELECT explode(array(cast(x'61ff62' AS string), 'a�b')) AS text")
    invalid_row, replacement_row = (
        count_tokens(docs, tokenizer_path(PIECE_MODEL)).select("n_tokens").collect()
    )
    assert invalid_row == replacement_row
