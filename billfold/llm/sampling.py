"""Size-limited stratified sampling of labelled documents for classifier training."""

import pickle
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from typing import TypeVar

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from billfold.llm.frames import collect_at_most, create_broadcast_table, make_text_udf

Model = TypeVar("Model")

MAX_LABELS = 1_000


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of documents and feature bytes to load into a single training task."""

    rows: int
    feature_bytes: int = 64 * 2**20


@dataclass(frozen=True)
class Sample:
    """Training examples in a deterministic pseudo-random order.

    `weights` holds the number of labelled documents that each example represents.
    """

    labels: np.ndarray
    features: list[np.ndarray]
    weights: np.ndarray


def fit_on_sample(
    docs_df: DataFrame,
    labels_df: DataFrame,
    extract_features: Callable[[list[str]], Iterable[np.ndarray]],
    dtype: DTypeLike,
    limits: SampleLimits,
    fit: Callable[[Sample], Model],
) -> Model:
    """Fit a model on a roughly class-balanced sample of the documents in `labels_df` (doc_id, label).

    IDs are sampled first and broadcast, so the corpus is scanned but not shuffled. Features are extracted from full
    texts as one `dtype` array each. `fit` must return a dataclass. Training runs in an executor task, and only the
    model is returned to the driver. Null IDs and labels are ignored, and a duplicate ID yields one example per label.
    The sample does not depend on row order or partitioning.
    """
    labels_df = labels_df.select("doc_id", "label").dropna()
    count_rows = collect_at_most(
        labels_df.groupBy("label").count(), MAX_LABELS, "different labels"
    )
    counts_df = create_broadcast_table(
        docs_df.sparkSession,
        count_rows,
        f"label {dict(labels_df.dtypes)['label']}, size bigint",
    )
    # Estimate each document's rank within its label when sorted by hash.
    expected_rank = (xxhash64("doc_id", "label") / 2.0**64 + 0.5) * col("size")
    ranked_df = labels_df.join(counts_df, "label").select(
        expected_rank.alias("place"), "label", "doc_id"
    )
    sampled_ids_df = (
        ranked_df.where(col("place") <= limits.rows)
        .distinct()
        .orderBy(*ranked_df.columns)
        .limit(limits.rows)
    )

    features_udf = make_text_udf(
        lambda texts: {"blob": [row.tobytes() for row in extract_features(texts)]},
        "blob binary",
    )
    sampled_docs_df = docs_df.select("doc_id", "text").join(
        broadcast(sampled_ids_df), "doc_id"
    )
    features_df = sampled_docs_df.select(
        *sampled_ids_df.columns, features_udf(col("text"))["blob"].alias("blob")
    )
    examples_df = features_df.groupBy(*sampled_ids_df.columns).agg(
        F.min("blob").alias("blob")
    )
    label_counts = dict(count_rows)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fit(_read_sample(batches, dtype, limits, label_counts))
        yield pa.record_batch({"fields": [pickle.dumps(vars(model))]})

    model_row = (
        examples_df.coalesce(1)
        .sortWithinPartitions(*sampled_ids_df.columns)
        .mapInArrow(fit_partition, "fields binary")
        .first()
    )
    untrained_model = fit(_read_sample([], dtype, limits, label_counts))
    return (
        replace(untrained_model, **pickle.loads(model_row.fields))
        if model_row
        else untrained_model
    )


def _read_sample(
    batches: Iterable[pa.RecordBatch],
    dtype: DTypeLike,
    limits: SampleLimits,
    label_counts: Mapping,
) -> Sample:
    """Build a weighted sample from the leading examples whose features fit within the byte limit."""
    labels = []
    features = []
    remaining_bytes = limits.feature_bytes
    for batch in batches:
        for label, blob in zip(batch["label"].to_pylist(), batch["blob"], strict=True):
            remaining_bytes -= blob.as_buffer().size
            if remaining_bytes >= 0:
                labels.append(label)
                features.append(np.frombuffer(blob.as_py(), dtype))
    sampled_counts = Counter(labels)
    return Sample(
        np.array(labels),
        features,
        np.array([label_counts[label] / sampled_counts[label] for label in labels]),
    )
