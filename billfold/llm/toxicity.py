"""A toxicity classifier trained on confirmed toxic and unlabelled documents, with no negative labels.

Training uses the risk estimator of Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator"
(2017). Unlabelled text mixes both classes, so the negative-class risk is estimated as the loss on unlabelled text
minus the prior times the loss on toxic text. An estimate below zero indicates overfitting, in which case the step
performs gradient ascent on that estimate instead.

The model is linear in binary features: whether each word or word stem occurs, and whether it occurs more than once.
Weights are non-negative, so padding toxic text with benign text cannot lower its score.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from billfold.llm.boosting import sigmoid
from billfold.llm.frames import make_text_udf, with_struct_fields
from billfold.llm.sampling import Sample, SampleLimits, fit_on_sample
from billfold.llm.texts import Bags, Characters, count_elements, positions_in_runs

_STEM_LETTERS = (4, 5, 6)


@dataclass(frozen=True)
class ToxicityTrainingParams:
    """Training hyperparameters. `sparsity` is the L1 penalty on a weight, in units of one confirmed example's loss.

    A term is selected only if it is at least `evidence` standard errors more frequent in confirmed text than in
    unlabelled text, and its estimated precision, given the prior, is at least `specificity`.
    """

    sample: SampleLimits = SampleLimits(rows=16_000)
    evidence: float = 4.0
    specificity: float = 0.5
    sparsity: float = 1.0
    steps: int = 300
    learning_rate: float = 0.1


def _extract_terms(texts: list[str]) -> Bags:
    """Hash each text's lower-cased words and their prefixes to term IDs. A repeated term also emits a second ID."""
    words = Characters([text.lower() for text in texts]).words(str.isalpha)
    terms = np.column_stack([~words.hashes, *map(words.stems, _STEM_LETTERS)])
    is_long_enough = words.lengths[:, np.newaxis] >= (1, *_STEM_LETTERS)
    text_indices = np.repeat(words.owner, is_long_enough.sum(axis=1))
    term_counts = count_elements(
        len(texts), text_indices, (terms[is_long_enough] >> 33).astype(np.uint32)
    )
    capped_counts = np.minimum(term_counts.weights, 2)
    term_ids = 2 * np.repeat(term_counts.elements, capped_counts) + positions_in_runs(
        capped_counts
    ).astype(np.uint32)
    return Bags(
        len(texts),
        np.repeat(term_counts.owner, capped_counts),
        term_ids,
        np.ones(len(term_ids)),
    )


def _look_up(
    vocabulary: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `terms` found in the sorted vocabulary, and the vocabulary indices of those terms."""
    indices = vocabulary.searchsorted(terms)
    is_known = (indices < len(vocabulary)) & (
        np.append(vocabulary, np.uint32(0))[indices] == terms
    )
    return is_known, indices[is_known]


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model whose log-odds are `bias` plus the `weights` of the terms in a text. `terms` must be sorted."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def predict(self, texts: list[str]) -> dict[str, np.ndarray]:
        """Return each text's toxicity probability, used as the `score` column of `score_toxicity`."""
        bags = _extract_terms(texts)
        is_known, indices = _look_up(self.terms, bags.elements)
        return {
            "score": sigmoid(
                self.bias
                + np.bincount(bags.owner[is_known], self.weights[indices], bags.size)
            )
        }


def fit_toxicity_model(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    training: ToxicityTrainingParams = ToxicityTrainingParams(),
) -> ToxicityModel:
    """Train with the documents whose `doc_id` is in `toxic_ids` as positives and all of `docs` as unlabelled.

    `prior` is the assumed fraction of `docs` that is toxic, and `training.sample` limits the combined size of both sets.
    Null and unmatched IDs are ignored. If there are no positives, the model predicts the prior for every text.
    """
    if not 0 < prior < 1:
        raise ValueError(f"The prior must lie between 0 and 1, not at {prior}.")

    def extract_features(texts: list[str]) -> list[np.ndarray]:
        bags = _extract_terms(texts)
        return bags.split(bags.elements)

    def fit(sample: Sample) -> ToxicityModel:
        return fit_positive_unlabelled(
            sample.features, sample.labels.astype(bool), prior, training
        )

    labels = toxic_ids.select("doc_id", lit(True).alias("label")).union(
        docs.select("doc_id", lit(False))
    )
    return fit_on_sample(
        docs, labels, extract_features, np.uint32, training.sample, fit
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the text is toxic. Null and empty texts get the model's minimum score."""
    return with_struct_fields(
        docs, make_text_udf(model.predict, "score double")(col("text"))
    )


def fit_positive_unlabelled(
    examples: Sequence[np.ndarray],
    is_positive: np.ndarray,
    prior: float,
    training: ToxicityTrainingParams,
) -> ToxicityModel:
    """Minimise the non-negative risk with the logistic loss. Each example is an array of distinct terms."""
    bias = math.log(prior / (1 - prior))
    n_positive = int(is_positive.sum())
    n_unlabelled = int((~is_positive).sum())
    if not n_positive or not n_unlabelled:
        return ToxicityModel(np.empty(0, np.uint32), np.empty(0), bias)
    terms = _select_informative_terms(examples, is_positive, prior, training)
    indices = [_look_up(terms, example)[1] for example in examples]
    row = np.repeat(np.arange(len(indices)), [len(idx) for idx in indices])
    column = np.concatenate(indices)

    positive_weights = is_positive * prior / n_positive
    negative_weights = ~is_positive / n_unlabelled - positive_weights
    l1_penalty = training.sparsity * prior / n_positive
    # The bias is the last parameter. Each Adam update is followed by a projection onto non-negative weights.
    parameters = np.append(np.zeros(len(terms)), bias)
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, training.steps + 1):
        logits = parameters[-1] + np.bincount(row, parameters[column], len(examples))
        scores = sigmoid(logits)
        if negative_weights @ np.logaddexp(0, logits) >= 0:
            logit_gradients = (
                positive_weights * (scores - 1) + negative_weights * scores
            )
        else:
            logit_gradients = -negative_weights * scores
        gradient = np.append(
            np.bincount(column, logit_gradients[row], len(terms)) + l1_penalty,
            logit_gradients.sum(),
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        learning_rate = training.learning_rate * (1 - step / training.steps)
        parameters -= (
            learning_rate
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    is_nonzero = parameters[:-1] > 0
    return ToxicityModel(
        terms[is_nonzero], parameters[:-1][is_nonzero], float(parameters[-1])
    )


def _select_informative_terms(
    examples: Sequence[np.ndarray],
    is_positive: np.ndarray,
    prior: float,
    training: ToxicityTrainingParams,
) -> np.ndarray:
    """Return the sorted terms that are significantly more frequent in positives and meet the precision threshold."""
    terms, pos_counts = np.unique(
        np.concatenate(list(compress(examples, is_positive))), return_counts=True
    )
    unlabelled_terms = np.sort(np.concatenate(list(compress(examples, ~is_positive))))
    unlabelled_counts = unlabelled_terms.searchsorted(
        terms, "right"
    ) - unlabelled_terms.searchsorted(terms)
    pos_rate = is_positive.mean()
    totals = pos_counts + unlabelled_counts
    is_significant = pos_counts - totals * pos_rate >= training.evidence * np.sqrt(
        totals * pos_rate * (1 - pos_rate)
    )
    meets_precision = (
        prior * pos_counts / pos_rate
        >= training.specificity * unlabelled_counts / (1 - pos_rate)
    )
    return terms[is_significant & meets_precision]
