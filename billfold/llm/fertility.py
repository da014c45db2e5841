"""Quality filters based on tokenizer fertility: how public tokenizers segment a text.

Prose falls within a narrow range of characters per token, byte fallback rate and token entropy. Markup, noise, broken
encodings and repetition are outliers. The range varies by language, so an acceptance band is computed for each
language, falling back to each script, from the quartiles of all its documents.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    lit,
    percentile,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from billfold.llm.frames import (
    with_working_columns,
    passthrough_name,
    restore_columns,
    make_text_udf,
)
from billfold.llm.text_statistics import TextStatistics
from billfold.llm.texts import Characters, count_elements
from billfold.llm.vocabularies import PieceVocabulary, RankVocabulary, load_vocabulary
from billfold.operators.relations import broadcast_if_small
from billfold.session import materialize


class _MetricSpec(NamedTuple):
    """Outlier settings for a metric: which tails to reject, and the minimum interquartile range to assume."""

    name: str
    rejects_low: bool
    rejects_high: bool
    least_spread: float


_METRICS = (
    _MetricSpec("chars_per_token", True, True, 0.05),
    _MetricSpec("fallback_share", False, True, 0.02),
    _MetricSpec("token_entropy", True, False, 0.02),
)
_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    script string, mean_tokens double, chars_per_token double, fallback_share double, token_entropy double
"""
# Above roughly this many tokens, the metrics for prose are largely independent of text length.
_SETTLED_TOKENS = 256


@dataclass(frozen=True)
class FertilityRules:
    """Filter thresholds. A band extends `spreads` IQRs beyond the quartiles and requires at least `min_documents`."""

    min_words: int = 10
    max_repeated_percent: int = 20
    spreads: float = 3.0
    min_documents: int = 30


def apply_fertility_rules(
    docs: DataFrame,
    vocabulary_paths: Sequence[str | Path],
    rules: FertilityRules = FertilityRules(),
) -> DataFrame:
    """Add quality metrics and flags to each document and drop `text`, which is read once and never materialized.

    - The `TextStatistics` counts, and `base_failed`: too few words, or too many words in repeated n-grams.
    - `chars_per_token`, `fallback_share` and `token_entropy`, averaged over the vocabularies. Entropy is normalized
      by that of a text of the same length, capped at 256 tokens, in which every token is distinct.
    - `band`: the document's `lang`, or its `script` if the language is null or rare, or null if that is also rare.
      Bands are computed from all documents that pass the base rules, and widen for short texts, which are noisier.
    - `outside`, the metrics outside the band (bounds inclusive), and `kept`: no failed base rules and no outliers.

    Null and empty texts get 0 for all counts and metrics, and fail the base rules.
    """
    metrics_udf = make_text_udf(
        partial(_compute_metrics, [load_vocabulary(path) for path in vocabulary_paths]),
        _METRICS_SCHEMA,
    )
    metrics_df = with_working_columns(
        docs, lang=col("lang").cast("string"), fields=metrics_udf(col("text"))
    )
    metrics_df = materialize(
        metrics_df.drop(passthrough_name(docs, "text"))
        .select("*", "fields.*")
        .drop("fields")
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeated_percent * n_words
    )
    df = metrics_df.withColumn("base_failed", base_failed)

    bands_df = materialize(_compute_quartiles(df, rules.min_documents))
    bands_df = broadcast_if_small(bands_df, bands_df.count())
    for column in ("lang", "script"):
        lookup_df = bands_df.select(struct("*").alias(f"by_{column}"))
        df = df.join(lookup_df, _group_key(column) == col(f"by_{column}.band"), "left")
    band = coalesce("by_lang", "by_script")
    outlier_metrics = (
        when(_is_outlier(metric, band, rules.spreads), metric.name)
        for metric in _METRICS
    )
    flagged_df = df.withColumns(
        {"band": band["band"], "outside": array_compact(array(*outlier_metrics))}
    )
    flagged_df = flagged_df.withColumn(
        "kept", ~col("base_failed") & (size("outside") == 0)
    )
    return restore_columns(
        flagged_df,
        docs,
        *StructType.fromDDL(_METRICS_SCHEMA).names,
        "base_failed",
        "band",
        "outside",
        "kept",
    )


def _compute_metrics(
    vocabularies: Sequence[PieceVocabulary | RankVocabulary], texts: list[str]
) -> dict[str, np.ndarray]:
    statistics = TextStatistics(texts)
    vocab_metrics = [
        _compute_token_metrics(vocabulary, texts, statistics.characters.lengths)
        for vocabulary in vocabularies
    ]
    means = {
        name: np.mean([metrics[name] for metrics in vocab_metrics], axis=0)
        for name in vocab_metrics[0]
    }
    return {
        **statistics.counts(),
        "script": _detect_dominant_scripts(statistics.characters),
        **means,
    }


def _compute_token_metrics(
    vocabulary: PieceVocabulary | RankVocabulary, texts: list[str], lengths: np.ndarray
) -> dict[str, np.ndarray]:
    token_ids = [vocabulary.encode(text) for text in texts]
    counts = np.array([len(ids) for ids in token_ids])
    bags = count_elements(
        len(texts), np.repeat(np.arange(len(texts)), counts), np.concatenate(token_ids)
    )
    return {
        "mean_tokens": counts,
        "chars_per_token": lengths / np.maximum(counts, 1),
        "fallback_share": bags.totals(
            bags.weights * vocabulary.is_fallback[bags.elements]
        )
        / np.maximum(counts, 1),
        "token_entropy": bags.entropy() / np.log2(np.clip(counts, 2, _SETTLED_TOKENS)),
    }


def _detect_dominant_scripts(characters: Characters) -> list[str | None]:
    """Return each text's most common script, from its letters' Unicode name prefixes. Ties break alphabetically."""
    script_to_id: dict[str, int] = {}

    def get_script_id(char: str) -> int:
        script = unicodedata.name(char, "UNKNOWN").split()[0]
        return (
            script_to_id.setdefault(script, len(script_to_id)) if char.isalpha() else -1
        )

    script_ids = characters.map(get_script_id, np.int16)
    names = sorted(script_to_id)
    letter_counts = [
        np.zeros_like(characters.lengths),
        *(characters.totals(script_ids == script_to_id[name]) for name in names),
    ]
    return [
        names[index - 1] if index else None
        for index in np.argmax(letter_counts, axis=0)
    ]


def _group_key(column: str) -> Column:
    return concat(lit(f"{column}:"), col(column))


def _compute_quartiles(df: DataFrame, min_documents: int) -> DataFrame:
    """Compute metric quartiles per language and per script. Rounding keeps the shuffled partial aggregates small."""
    quartiles = (
        percentile(F.round(name, 3), [0.25, 0.75]).alias(name) for name, *_ in _METRICS
    )
    exploded_df = df.where(~col("base_failed")).withColumn(
        "band", explode(array(_group_key("lang"), _group_key("script")))
    )
    bands_df = (
        exploded_df.dropna(subset="band")
        .groupBy("band")
        .agg(count("*").alias("documents"), *quartiles)
    )
    return bands_df.where(col("documents") >= min_documents)


def _is_outlier(metric: _MetricSpec, band: Column, iqr_multiplier: float) -> Column:
    value = col(metric.name)
    q1 = band[metric.name][0]
    q3 = band[metric.name][1]
    short_text_factor = sqrt(
        greatest(try_divide(lit(_SETTLED_TOKENS), "mean_tokens"), lit(1.0))
    )
    margin = (
        iqr_multiplier * greatest(q3 - q1, lit(metric.least_spread)) * short_text_factor
    )
    return ((value < q1 - margin) & metric.rejects_low) | (
        (value > q3 + margin) & metric.rejects_high
    )
