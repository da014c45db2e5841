"""Language identification with a linear softmax classifier over averaged embeddings of hashed subwords.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). Embeddings are zero-initialized
and there is no bias term, so a text of unseen subwords gets uniform probabilities and is rejected.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from billfold.llm.frames import make_text_udf, with_struct_fields
from billfold.llm.sampling import Sample, SampleLimits, fit_on_sample
from billfold.llm.texts import Characters, count_elements

UNDETERMINED = "und"

_LONGEST_SUBWORD = 4
_BUCKET_BITS = 18
_HASH_FACTOR = 0x9E3779B1
_SUBWORD_DTYPE = np.dtype([("bucket", np.uint32), ("count", np.float32)])
_CALIBRATION_EVERY = 5
# The calibrated threshold is clamped to this range: lower scores are always rejected and higher ones always accepted.
# A text that quotes another language scores lower than a monolingual one, and should not be rejected for that.
_THRESHOLD_RANGE = (0.51, 0.65)


@dataclass(frozen=True)
class LanguageTrainingParams:
    """Training hyperparameters. `false_rejections` is the fraction of correct predictions the threshold may reject."""

    sample: SampleLimits = SampleLimits(rows=4_000)
    dimensions: int = 16
    steps: int = 8_000
    learning_rate: float = 0.5
    false_rejections: float = 0.001
    seed: int = 0


def _letter_code(char: str) -> int:
    return ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else 0


def _subword_buckets(characters: Characters) -> np.ndarray:
    """Return the hash bucket of each character 2- to 4-gram (including word boundaries) by length and position, or 0."""
    size = len(characters.codes)
    letters = np.pad(characters.map(_letter_code, np.uint32), (1, _LONGEST_SUBWORD))
    is_letter = letters > 0
    buckets = np.empty((_LONGEST_SUBWORD - 1, size), np.uint32)
    hashes = (letters[:size] + 1) * _HASH_FACTOR
    is_subword = is_letter[:size] | is_letter[1 : size + 1]
    for offset in range(1, _LONGEST_SUBWORD):
        hashes = (
            hashes ^ (hashes >> 15) ^ letters[offset : size + offset]
        ) * _HASH_FACTOR
        buckets[offset - 1] = ((hashes >> (32 - _BUCKET_BITS)) + 1) * is_subword
        is_subword &= is_letter[offset : size + offset]
    return buckets


def _subword_counts(texts: list[str]) -> list[np.ndarray]:
    characters = Characters(texts)
    buckets = _subword_buckets(characters)
    text_idx = np.repeat(np.arange(len(texts)), (characters.lengths + 1) * len(buckets))
    buckets = buckets.T.ravel()
    bags = count_elements(len(texts), text_idx[buckets > 0], buckets[buckets > 0])
    return bags.split(np.rec.fromarrays([bags.elements, bags.weights], _SUBWORD_DTYPE))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. `embeddings` has one row per dimension, and `weights` maps mean embeddings to logits.

    Logits are divided by `temperature` and shrunk for short texts; they are halved at `half_trust` subwords.
    """

    languages: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    half_trust: float = 1.0
    threshold: float = _THRESHOLD_RANGE[0]

    def probabilities(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each text's language probabilities, given its summed embeddings and subword count."""
        return _softmax(
            sums
            / (counts + self.half_trust)[:, np.newaxis]
            @ self.weights
            / self.temperature
        )

    def predict(self, texts: list[str]) -> dict[str, np.ndarray]:
        """Predict each text's language, returning the output columns of `identify_language`."""
        characters = Characters(texts)
        buckets = _subword_buckets(characters).astype(np.intp)
        sums = np.column_stack(
            [
                characters.totals(row.take(buckets).sum(axis=0))
                for row in self.embeddings
            ]
        )
        probabilities = self.probabilities(
            sums, characters.totals(np.count_nonzero(buckets, axis=0))
        )
        has_letter = characters.totals(characters.map(str.isalpha)) > 0
        prediction = np.where(
            has_letter, self.languages[probabilities.argmax(axis=1)], UNDETERMINED
        )
        score = np.where(prediction != UNDETERMINED, probabilities.max(axis=1), 0.0)
        return {
            "lang_pred": prediction,
            "score": score,
            "rejected": score < self.threshold,
        }


def fit_language_model(
    docs: DataFrame, training: LanguageTrainingParams = LanguageTrainingParams()
) -> LanguageModel:
    """Train a classifier on the `text` and `lang` columns of a sample of `docs`, limited by `training.sample`.

    Every fifth example of each language is held out to calibrate the scores and the threshold. Rows with no id, no
    language or no letters are ignored. If no rows remain, the model labels every text as undetermined.
    """
    labels_df = docs.select("doc_id", col("lang").cast("string").alias("label"))
    fit = partial(_fit, training=training)
    return fit_on_sample(
        docs.where(isnotnull("lang")),
        labels_df,
        _subword_counts,
        _SUBWORD_DTYPE,
        training.sample,
        fit,
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its calibrated probability `score`, and a `rejected` flag for scores below the threshold.

    Null texts and texts without letters are labeled `und` with score 0 and rejected. Ties go to the language that
    sorts first by code point. Requires no shuffle.
    """
    return with_struct_fields(docs, _prediction(model))


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the rows of `docs`, unchanged, that `identify_language` does not reject."""
    return docs.where(~_prediction(model)["rejected"])


def _prediction(model: LanguageModel) -> Column:
    return make_text_udf(
        model.predict, "lang_pred string, score double, rejected boolean"
    )(col("text"))


def _fit(sample: Sample, training: LanguageTrainingParams) -> LanguageModel:
    examples = [subwords for subwords in sample.features if len(subwords)]
    if not examples:
        return LanguageModel(
            np.array([UNDETERMINED]),
            np.zeros((1, 2**_BUCKET_BITS + 1), np.float32),
            np.ones((1, 1)),
        )
    languages, targets = np.unique(
        sample.labels[[len(row) > 0 for row in sample.features]], return_inverse=True
    )
    indices_by_language = (
        np.flatnonzero(targets == target) for target in range(len(languages))
    )
    holdout_idx = np.concatenate(
        [
            indices[_CALIBRATION_EVERY - 1 :: _CALIBRATION_EVERY]
            for indices in indices_by_language
        ]
    )
    train_idx = np.setdiff1d(np.arange(len(examples)), holdout_idx)

    embeddings, weights = _run_sgd(
        [examples[i] for i in train_idx], targets[train_idx], len(languages), training
    )
    # Project the embeddings onto the subspace that affects the logits, which has at most one dimension per language.
    basis, weights = np.linalg.qr(weights)
    model = LanguageModel(
        languages, np.ascontiguousarray((embeddings @ basis).T), weights.astype(float)
    )
    if not len(holdout_idx):
        return model
    return _calibrate(
        model,
        [examples[i] for i in holdout_idx],
        targets[holdout_idx],
        training.false_rejections,
    )


def _run_sgd(
    examples: Sequence[np.ndarray],
    targets: np.ndarray,
    num_classes: int,
    training: LanguageTrainingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy with SGD, using one random example per step and linear learning rate decay."""
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((2**_BUCKET_BITS + 1, training.dimensions), np.float32)
    weights = rng.normal(
        0, training.dimensions**-0.5, (training.dimensions, num_classes)
    ).astype(np.float32)
    learning_rates = np.linspace(
        training.learning_rate, 0, training.steps, dtype=np.float32
    )
    for lr, example_idx in zip(
        learning_rates, rng.integers(len(examples), size=training.steps), strict=True
    ):
        buckets = examples[example_idx]["bucket"]
        counts = examples[example_idx]["count"]
        frequencies = counts / counts.sum()
        vectors = embeddings[buckets]
        hidden = frequencies @ vectors
        error = _softmax(hidden @ weights)
        error[targets[example_idx]] -= 1
        # Normalize the update so that the step in a text's mean embedding is independent of its subword count.
        embeddings[buckets] = vectors - np.outer(
            frequencies * (lr / (frequencies @ frequencies)), weights @ error
        )
        weights -= np.outer(hidden * (lr / (1 + hidden @ hidden)), error)
    return embeddings, weights


def _calibrate(
    model: LanguageModel,
    examples: Sequence[np.ndarray],
    targets: np.ndarray,
    false_rejection_rate: float,
) -> LanguageModel:
    """Grid-search the logit scaling that minimizes log loss on held-out examples, then set the rejection threshold."""
    sums = np.array(
        [
            model.embeddings[:, subwords["bucket"]] @ subwords["count"]
            for subwords in examples
        ]
    )
    counts = np.array([subwords["count"].sum() for subwords in examples])
    # Smooth the labels as in Platt scaling, so that an error-free holdout set does not drive the temperature to zero.
    num_classes = len(model.languages)
    smoothed_targets = (np.eye(num_classes)[targets] * len(targets) + 1) / (
        len(targets) + num_classes
    )
    param_grid = product(np.geomspace(0.05, 20, 41), np.geomspace(1, 256, 9))
    model = min(
        (
            replace(model, temperature=temperature, half_trust=shrinkage)
            for temperature, shrinkage in param_grid
        ),
        key=lambda candidate: -(
            smoothed_targets * np.log(candidate.probabilities(sums, counts) + 1e-300)
        ).sum(),
    )
    probabilities = model.probabilities(sums, counts)
    correct_scores = probabilities.max(axis=1)[probabilities.argmax(axis=1) == targets]
    threshold = np.quantile([*correct_scores, 1.0], false_rejection_rate)
    return replace(model, threshold=float(np.clip(threshold, *_THRESHOLD_RANGE)))
