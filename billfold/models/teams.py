"""Attribute GCP charges to teams using a model trained on charges that have a team label.

The model is a lookup table of the most frequent team for each context seen in training. A charge is assigned
the team of its most specific known context, so a new SKU falls back to its project, a new project to its
account, and so on.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    isnull,
    min_by,
    posexplode_outer,
    struct,
    to_json,
    try_divide,
    when,
)

from billfold.functions.dates import timestamp_literal
from billfold.functions.ledger import TEAM_LABEL, label_value
from billfold.operators.relations import join_null_safe, scalar_aggregate
from billfold.sources.storage import publish_table

CHARGE_KEY = ("source_system", "project_id", "service", "sku_id")

# Ordered from most to least specific.
_CONTEXTS = (
    ("project_id", "service", "sku_id"),
    ("project_id", "service"),
    ("project_id",),
    ("source_system", "service"),
    ("source_system",),
    ("service",),
)
_ANY_CONTEXT = "{}"


def labelled_counts(ledger: DataFrame) -> DataFrame:
    """Count charges per account, project, service, SKU and team. The team is null for unlabelled charges."""
    charges = ledger.select(
        "source_system",
        col("project.id").alias("project_id"),
        col("service.description").alias("service"),
        col("sku.id").alias("sku_id"),
        label_value(TEAM_LABEL).alias("team"),
    )
    return charges.groupBy(*CHARGE_KEY, "team").agg(count("*").alias("lines"))


def fit_team_model(counts: DataFrame) -> DataFrame:
    """Find the most frequent team per context. Confidence is its vote share, smoothed by adding one to the total."""
    votes = (
        counts.where(isnotnull("team"))
        .withColumn(
            "context", explode(array_append(array_compact(_contexts()), _ANY_CONTEXT))
        )
        .groupBy("context", "team")
        .agg(F.sum("lines").alias("votes"))
    )
    return votes.groupBy("context").agg(
        min_by("team", struct(-col("votes"), "team")).alias("predicted_team"),
        (F.max("votes") / (F.sum("votes") + 1)).alias("confidence"),
        F.sum("votes").alias("votes"),
    )


def predict_teams(counts: DataFrame, model: DataFrame) -> DataFrame:
    """Predict a team and confidence per account, project, service and SKU. Existing labels only affect the counts."""
    charges = counts.groupBy(*CHARGE_KEY).agg(
        F.sum("lines").alias("line_count"),
        F.sum(when(isnull("team"), col("lines")).otherwise(0)).alias(
            "unlabelled_lines"
        ),
    )
    prediction = struct("predicted_team", "confidence")
    context_predictions = model.select("context", prediction.alias("guess"))
    exploded_contexts = posexplode_outer(array_compact(_contexts())).alias(
        "width", "context"
    )
    candidates = charges.select("*", exploded_contexts).join(
        context_predictions, "context", "left"
    )
    most_specific_match = min_by("guess", when(isnotnull("guess"), col("width")))
    # Look up the default once, since joining on its constant key would shuffle every charge to one task.
    default_prediction = scalar_aggregate(
        context_predictions.where(col("context") == _ANY_CONTEXT), F.max("guess")
    )
    predictions = candidates.groupBy(*charges.columns).agg(
        most_specific_match.alias("guess")
    )
    return predictions.withColumn(
        "guess", coalesce("guess", default_prediction)
    ).select(*charges.columns, "guess.*")


def prediction_accuracy(predictions: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute the fraction of labelled charges whose team was predicted correctly."""
    labelled_predictions = join_null_safe(
        counts.where(isnotnull("team")), predictions, CHARGE_KEY
    )
    correct_count = F.sum(
        when(col("team") == col("predicted_team"), col("lines")).otherwise(0)
    )
    return labelled_predictions.agg(
        F.sum("lines").alias("labelled_lines"),
        try_divide(correct_count, F.sum("lines")).alias("accuracy"),
    )


def publish_teams(ledger: DataFrame, cutoff: datetime, output_dir: str) -> DataFrame:
    """Train on usage before `cutoff` and score the usage since. Writes `model`, `predictions`, `accuracy`."""
    is_training = col("usage_start_time") < timestamp_literal(cutoff)
    model = publish_table(
        fit_team_model(labelled_counts(ledger.where(is_training))),
        f"{output_dir}/model",
    )
    holdout_counts = labelled_counts(ledger.where(~is_training))
    predictions = publish_table(
        predict_teams(holdout_counts, model), f"{output_dir}/predictions"
    )
    publish_table(
        prediction_accuracy(predictions, holdout_counts), f"{output_dir}/accuracy"
    )
    return predictions


def _contexts() -> Column:
    """Return a charge's contexts as JSON strings, most specific first. A context with any null field is null."""
    context_keys = (
        when(concat(*columns).isNotNull(), to_json(struct(*columns)))
        for columns in _CONTEXTS
    )
    return array(*context_keys)
