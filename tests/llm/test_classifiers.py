"""Tests for the three classifiers on held-out rows, and for the underlying sampling and gradient boosting."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from billfold.llm import queries
from billfold.llm.boosting import BoostingParams, fit_forest, sigmoid
from billfold.llm.language import (
    LanguageTrainingParams,
    drop_unidentified,
    fit_language_model,
    identify_language,
)
from billfold.llm.quality import fit_quality_model, score_quality
from billfold.llm.sampling import SampleLimits, fit_on_sample
from billfold.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.building import make_df, values
from tests.llm.corpus import (
    SYLLABLES,
    get_column_ordered_by_id,
    make_document,
    create_documents_df,
    create_documents_from_texts,
    generate_text,
)

# Classifier name -> (query, label column, held-out fold, number of folds).
CLASSIFIERS = {
    "toxicity": (queries.toxicity_scores, "toxic", 2, 4),
    "quality": (queries.quality_scores, "quality", 0, 5),
    "language": (queries.language_predictions, "lang", 1, 3),
}


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs = create_documents_df(
        spark,
        [
            *(make_document(n, f"{n:04}") for n in range(1000)),
            *[make_document(7, "zzzz")] * 500,
        ],
    )
    labels = spark.range(1000).selectExpr("id AS doc_id", "int(id < 10) AS label")

    def extract_length_features(texts):
        return [np.array([len(text)]) for text in texts]

    def draw_sample(df, limits):
        return fit_on_sample(
            df, labels, extract_length_features, np.int64, limits, lambda sample: sample
        )

    sample = draw_sample(docs, SampleLimits(rows=60))
    assert (
        45 <= len(sample.labels) <= 60
        and sample.labels.sum() == 10
        and sample.weights.sum() == pytest.approx(1000)
    )
    smaller_sample = draw_sample(
        docs.repartition(3), SampleLimits(rows=60, feature_bytes=8 * 25)
    )
    assert smaller_sample.labels.tolist() == sample.labels[:25].tolist()


def test_forest_learns_interaction_and_matches_recursive_traversal():
    points = np.random.default_rng(0).uniform(-1, 1, (3000, 3))
    labels = ((points[:, 0] > 0.2) ^ (points[:, 1] > -0.3)).astype(int)
    forest = fit_forest(
        points[:2000], labels[:2000], np.ones(2000), BoostingParams(trees=20)
    )
    assert ((forest.probabilities(points[2000:]) > 0.5) == labels[2000:]).mean() > 0.97

    def get_leaf_value(point, tree, node=0):
        if node >= forest.features.shape[1]:
            return forest.leaves[tree, node - forest.features.shape[1]]
        return get_leaf_value(
            point,
            tree,
            2 * node
            + 1
            + int(point[forest.features[tree, node]] > forest.thresholds[tree, node]),
        )

    expected_logits = [
        forest.base + sum(get_leaf_value(point, tree) for tree in range(20))
        for point in points[:20]
    ]
    assert forest.probabilities(points[:20]) == pytest.approx(
        sigmoid(np.array(expected_logits))
    )


def test_identical_features_predict_weighted_label_mean():
    labels = np.tile([0, 1], 500)
    weights = np.tile([1.0, 4.0], 500)
    forest = fit_forest(np.zeros((1000, 2)), labels, weights, BoostingParams())
    assert forest.probabilities(np.ones((1, 2))) == pytest.approx(0.8, abs=0.01)


def test_toxicity_model_learns_when_most_positives_are_unlabelled(spark):
    insults = ("grobnak", "zibbler", "fnordling")
    texts = [
        generate_text(n, 60) + f" {insults[n % 3].upper()}!" * (n % 4 == 0)
        for n in range(1200)
    ]
    docs = create_documents_from_texts(spark, texts)
    model = fit_toxicity_model(docs, docs.where("doc_id % 16 = 0"), prior=0.25)
    eval_texts = [
        None,
        "",
        generate_text("new", 60),
        generate_text("new", 30_000),
        "you zibbler",
        generate_text("new", 30_000) + " grobnak",
    ]
    scores = get_column_ordered_by_id(
        score_toxicity(create_documents_from_texts(spark, eval_texts), model), "score"
    )
    assert (
        scores[0] == scores[1] == min(scores)
        and max(scores[:4]) < 0.2
        and min(scores[4:]) > 0.7
    )


def test_rejects_unknown_scripts_and_texts_without_letters(spark):
    rows = [
        make_document(n, generate_text(n, 5 + n % 40, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 60)
    ]
    model = fit_language_model(
        create_documents_df(spark, rows), LanguageTrainingParams(steps=1500)
    )
    known_language_texts = [
        generate_text("new", 20, "aa").upper(),
        generate_text("new", 20, "cc"),
        generate_text(0, 50) + " " + generate_text("new", 30_000, "bb"),
    ]
    docs = create_documents_from_texts(
        spark, [None, "", "12 + 3 😀", "これは何語ですか", *known_language_texts]
    )
    rows = values(
        identify_language(docs, model), "doc_id", "lang_pred", "score", "rejected"
    )
    assert [row[1:] for row in rows[:4]] == [
        *[("und", 0, True)] * 3,
        ("aa", pytest.approx(1 / 3), True),
    ]
    assert [(lang, score > 0.9) for _, lang, score, _ in rows[4:]] == [
        ("aa", True),
        ("cc", True),
        ("bb", True),
    ]
    assert (
        get_column_ordered_by_id(drop_unidentified(docs, model), "text")
        == known_language_texts
    )


def test_models_return_defaults_without_training_examples(spark):
    docs = create_documents_df(spark, [make_document(1, "some text", lang=None)])
    incomplete_labels = make_df(
        spark, "doc_id bigint, quality int", [{"doc_id": 1}, {"quality": 1}]
    )
    assert get_column_ordered_by_id(
        score_quality(docs, fit_quality_model(docs, incomplete_labels)), "score"
    ) == [0.5]
    assert get_column_ordered_by_id(
        score_toxicity(docs, fit_toxicity_model(docs, docs.limit(0), 0.1)), "score"
    ) == [pytest.approx(0.1)]
    assert values(
        identify_language(docs, fit_language_model(docs)), "lang_pred", "score"
    ) == [("und", 0)]


@pytest.mark.parametrize(
    ("name", "least_recall"), [("toxicity", 0.9), ("quality", 0.97), ("language", 0.97)]
)
def test_held_out_recall_meets_threshold_for_every_class(
    spark, large_sample_dir, name, least_recall
):
    query, label_col, fold, num_folds = CLASSIFIERS[name]
    labels = queries.read_table(
        spark, large_sample_dir, "documents" if label_col == "lang" else "labels"
    )
    prediction_col = "lang_pred" if label_col == "lang" else "predicted"
    rows = values(
        query(spark, large_sample_dir).join(labels, "doc_id"),
        "doc_id",
        "held_out",
        label_col,
        prediction_col,
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % num_folds == fold)
        for doc_id, held_out, *_ in rows
    )
    for label in {row[2] for row in rows}:
        predictions = [
            predicted
            for _, held_out, actual, predicted in rows
            if held_out and actual == label
        ]
        assert predictions.count(label) >= least_recall * len(predictions)


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path, name):
    query, label_col, fold, num_folds = CLASSIFIERS[name]
    held_out = crc32(col("doc_id").cast("string")) % num_folds == fold
    for table in ("documents", "labels"):
        df = queries.read_table(spark, sample_dir, table)
        if label_col in df.columns:
            df = df.withColumn(
                label_col,
                when(held_out, "zz" if label_col == "lang" else 1).otherwise(
                    col(label_col)
                ),
            )
        df.repartition(2).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert get_column_ordered_by_id(
        query(spark, str(tmp_path)), "score"
    ) == pytest.approx(get_column_ordered_by_id(query(spark, sample_dir), "score"))
