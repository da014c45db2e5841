"""Predict the settled amount of a daily cost from its first, incomplete version.

The unreported portion depends on how early the first version arrived and on the account's feed. The model
is a table of growth factors: the median ratio of settled to first amount per account and age, with an
age-only fallback for accounts without enough history. An age with too few keys uses the nearest age's factor.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
)

from billfold.domain import CLEAN_KEY
from billfold.functions.dates import timestamp_literal, utc_date
from billfold.functions.money import ratio
from billfold.functions.statistics import grid_quantiles
from billfold.operators.relations import scalar_aggregate
from billfold.operators.versions import (
    TIE_BREAK,
    filter_keyed_versions,
    ascending_sort_key,
    latest_first_sort_key,
)
from billfold.sources.storage import publish_table

# Keys first seen within this interval before the cutoff may still change, so they are excluded from training.
SETTLING_TIME = timedelta(days=3)

_MIN_KEYS = 3


def first_and_last_amounts(conform: DataFrame) -> DataFrame:
    """Return the first non-null amount, its age in days, and the last non-null amount for each clean key."""
    first_version = col("first")
    last_version = col("last")["row"]
    versions_by_key = (
        filter_keyed_versions(conform.where(isnotnull("amount")))
        .groupBy(*CLEAN_KEY)
        .agg(
            F.min(ascending_sort_key("updated_at", *TIE_BREAK)).alias("first"),
            F.min(latest_first_sort_key("updated_at")).alias("last"),
        )
    )
    age_days = datediff(utc_date(first_version["updated_at"]), "start_date")
    return versions_by_key.select(
        *CLEAN_KEY,
        first_version["updated_at"].alias("first_seen_at"),
        age_days.alias("age_days"),
        first_version["amount"].alias("first_amount"),
        last_version["amount"].alias("last_amount"),
        (last_version["updated_at"] > first_version["updated_at"]).alias("seen_again"),
    )


def fit_growth_factors(conform: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit growth factors on the versions written before `cutoff`. Rows with a null account apply to any account."""
    amounts = first_and_last_amounts(
        conform.where(col("updated_at") < timestamp_literal(cutoff))
    )
    settled = amounts.where(
        col("seen_again")
        & (col("first_seen_at") < timestamp_literal(cutoff - SETTLING_TIME))
    )
    return (
        settled.withColumn("change", ratio(col("last_amount"), col("first_amount")))
        .groupingSets(
            [["age_days", "source_system"], ["age_days"]], "age_days", "source_system"
        )
        .agg(
            grid_quantiles(col("change"), 0.5, step=0.001).alias("growth"),
            count("change").alias("keys"),
        )
        .where(col("keys") >= _MIN_KEYS)
    )


def predict_settled(amounts: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_amount` to rows with a source_system, age_days and first_amount."""
    account_factors = model.select(
        "source_system", "age_days", col("growth").alias("own_growth")
    )
    # There is at most one entry per age, so the list size is bounded by the date range.
    fallback_factors = scalar_aggregate(
        model.where(isnull("source_system")), collect_list(struct("age_days", "growth"))
    )
    age_distances = transform(
        "by_age",
        lambda entry: struct(
            F.abs(entry["age_days"] - col("age_days")), entry.alias("entry")
        ),
    )
    growth = coalesce(
        "own_growth", array_min(age_distances)["entry"]["growth"], lit(1.0)
    )
    joined = amounts.join(
        account_factors, ["source_system", "age_days"], "left"
    ).withColumn("by_age", fallback_factors)
    return joined.select(
        *amounts.columns, (col("first_amount") * growth).alias("predicted_amount")
    )


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """Sum the absolute errors of the predicted and first amounts over keys that have a later version."""
    last_amount = col("last_amount").cast("double")
    return predictions.where("seen_again").agg(
        count("*").alias("keys"),
        F.sum(F.abs(col("predicted_amount") - last_amount)).alias("predicted_error"),
        F.sum(F.abs(col("first_amount") - last_amount)).alias("first_amount_error"),
    )


def publish_settlement(
    conform: DataFrame, cutoff: datetime, output_dir: str
) -> DataFrame:
    """Train on data before `cutoff` and score the keys first seen since. Writes `model`, `predictions`, `errors`."""
    model = publish_table(fit_growth_factors(conform, cutoff), f"{output_dir}/model")
    holdout = first_and_last_amounts(conform).where(
        col("first_seen_at") >= timestamp_literal(cutoff)
    )
    predictions = publish_table(
        predict_settled(holdout, model), f"{output_dir}/predictions"
    )
    publish_table(prediction_errors(predictions), f"{output_dir}/errors")
    return predictions.select(*CLEAN_KEY, "first_amount", "predicted_amount")
