"""Named corpus queries. Each applies one operator to the full `documents` table in a directory of Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    count_if,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from billfold.llm.credentials import STRONG_PATTERNS, find_secrets
from billfold.llm.decontamination import find_contamination
from billfold.llm.fertility import apply_fertility_rules
from billfold.llm.language import fit_language_model, identify_language
from billfold.llm.mixing import MixConfig, Source, plan_mix
from billfold.llm.near_duplicates import cluster_near_duplicates
from billfold.llm.quality import fit_quality_model, score_quality
from billfold.llm.sharding import shard_documents
from billfold.llm.token_counts import count_tokens
from billfold.llm.toxicity import fit_toxicity_model, score_toxicity
from billfold.llm.vocabularies import tokenizer_path

PIECE_MODEL = "piece_bpe_32k.model"
FERTILITY_VOCABULARIES = (PIECE_MODEL, "byte_bpe_multi_50k.tiktoken")
SHARDS = 24
SHARD_DIMENSIONS = ("source", "lang", "n_chars")
DECISION_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` (doc_id, quality, toxic) or `benchmark` (item_id, text) table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rotating_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the weights 1, 2 and 3 to sources in round-robin order."""
    return {source: index % 3 + 1 for index, source in enumerate(sources)}


MIX_CONFIG = MixConfig(rotating_weights, shards=SHARDS)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's unigram token count."""
    docs_df = read_table(spark, data_dir, "documents")
    return count_tokens(docs_df, tokenizer_path(PIECE_MODEL, tokenizer_dir)).select(
        "doc_id", "n_tokens"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix and its assigned shards."""
    plan_df = plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)
    sampled_words = (col("size") * size("placements")).alias("taken")
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        col("placements.shard").alias("shards"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of near-equal byte size. Changing the shard count may reassign any row."""
    docs_df = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32("text")
    )
    return shard_documents(docs_df, SHARD_DIMENSIONS, shards=SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by the cluster's lowest `doc_id`."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter. Non-toxic labels are used only to estimate the prior."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    labels_df = read_table(spark, data_dir, "labels").where(~is_held_out)
    num_toxic, num_labelled = labels_df.agg(
        count_if(col("toxic") == 1), count("toxic")
    ).first()
    # Smooth the prior towards 0.1 so it is defined without labels and is never 0 or 1.
    prior = (num_toxic + 0.5) / (num_labelled + 5)
    model = fit_toxicity_model(
        docs_df.where(~is_held_out), labels_df.where(col("toxic") == 1), prior
    )
    return _select_predictions(score_toxicity(docs_df, model), is_held_out)


def fertility_verdicts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's word counts, tokenizer metrics and whether it passes the quality rules."""
    paths = [tokenizer_path(name, tokenizer_dir) for name in FERTILITY_VOCABULARIES]
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    metric_cols = ("chars_per_token", "fallback_share", "token_entropy")
    return apply_fertility_rules(docs_df, paths).select(
        "doc_id", *count_cols, "base_failed", "kept", *metric_cols, "band"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans in each document, plus counts and a digest of the strong-pattern matches."""

    def filter_by_kind(*names: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*names))

    def format_spans(spans: Column | str) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    strong_kinds = [pattern.name for pattern in STRONG_PATTERNS]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(name)).cast("bigint").alias(f"n_{name}")
            for name in strong_kinds
        ),
        sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth from training."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    model = fit_quality_model(
        docs_df, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    return _select_predictions(score_quality(docs_df, model), is_held_out)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched items."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third from training."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    predictions_df = identify_language(
        docs_df, fit_language_model(docs_df.where(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _select_predictions(scored_df: DataFrame, is_held_out: Column) -> DataFrame:
    prediction = (col("score") >= DECISION_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", prediction.alias("predicted")
    )
