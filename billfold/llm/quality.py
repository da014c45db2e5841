"""Document quality classifier using gradient-boosted trees on text statistics."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from billfold.llm.boosting import BoostingParams, Forest, fit_forest
from billfold.llm.frames import make_text_udf, with_struct_fields
from billfold.llm.sampling import Sample, SampleLimits, fit_on_sample
from billfold.llm.text_statistics import TextStatistics


def _feature_matrix(texts: list[str]) -> np.ndarray:
    return np.column_stack(list(TextStatistics(texts).features().values()))


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    limits: SampleLimits = SampleLimits(rows=20_000),
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train on a sample, capped by `limits`, of the documents labelled 0 or 1 in `labels_df` (doc_id, quality).

    Both classes are sampled about equally and reweighted to their true proportions, so scores are probabilities.
    Other labels are ignored, and a document with both labels counts for both classes. With no training examples,
    all scores are 0.5.
    """

    def fit(sample: Sample) -> Forest:
        return fit_forest(
            np.array(sample.features), sample.labels, sample.weights, params
        )

    valid_labels_df = labels_df.select(
        "doc_id", col("quality").cast("int").alias("label")
    ).where(col("label").isin(0, 1))
    return fit_on_sample(docs_df, valid_labels_df, _feature_matrix, float, limits, fit)


def score_quality(docs_df: DataFrame, model: Forest) -> DataFrame:
    """Add `score`, the probability that the text is high quality. Null text is scored as an empty string."""
    score_udf = make_text_udf(
        lambda texts: {"score": model.probabilities(_feature_matrix(texts))},
        "score double",
    )
    return with_struct_fields(docs_df, score_udf(col("text")))
