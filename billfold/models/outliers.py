"""Compute outlier scores for AWS line items to flag possible billing errors.

Each item is compared with its peer group: items with the same service, usage type and line type. For each group
the model stores the median and spread of log unit price, quantity and cost, the hour-of-day distribution, and
the frequency of zero values, which a log scale cannot represent. Medians are robust to the outliers that the
model is meant to detect.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    exp,
    get,
    greatest,
    lit,
    log,
    sqrt,
    struct,
    when,
)

from billfold.functions.dates import utc_hour
from billfold.functions.ledger import is_positive_finite
from billfold.functions.statistics import grid_quantiles
from billfold.operators.line_items import deduplicate_items
from billfold.operators.relations import join_null_safe
from billfold.sources.storage import publish_table

SUSPECT_SCORE = 6.0

_PEER_KEY = ("service", "usage_type", "line_type")
# Minimum spread per feature, on a natural log scale. Prices are fixed, so even a small deviation is
# significant, whereas a resource can legitimately use or cost ten times as much as its peers.
_MIN_SPREADS = {"unit_price": 0.1, "quantity": 1.5, "cost": 1.5}
_IQR_TO_STDDEV_RATIO = 1.349
# Scores shrink towards zero in small groups, by half at this size, since a single item gives no usable baseline.
_SHRINKAGE_ITEMS = 3
_HOURS = 24
# With this weight, a zero value is flagged when none of about 30 peers has one.
_ZERO_WEIGHT = 3


def item_features(aws_items: DataFrame) -> DataFrame:
    """Deduplicate line items and add the UTC hour and log unit price, quantity and cost (null where undefined)."""
    items = deduplicate_items(
        aws_items,
        "source_system",
        *_PEER_KEY,
        "usage_start",
        "usage_quantity",
        "blended_cost",
    )
    log_cost = _log_magnitude(col("blended_cost"))
    log_quantity = _log_magnitude(col("usage_quantity"))
    return items.withColumns(
        {
            "log_unit_price": log_cost - log_quantity,
            "log_quantity": log_quantity,
            "log_cost": log_cost,
            "hour": utc_hour("usage_start"),
        }
    )


def fit_peer_baselines(features: DataFrame) -> DataFrame:
    """Compute each peer group's feature quartiles and its item counts by start hour, negative cost and zero value."""
    quartiles = (
        grid_quantiles(col(f"log_{name}"), [0.25, 0.5, 0.75], step=0.01).alias(
            f"{name}_quartiles"
        )
        for name in _MIN_SPREADS
    )
    return features.groupBy(*_PEER_KEY).agg(
        count("*").alias("peers"),
        count_if(col("blended_cost") < 0).alias("negative_peers"),
        array(*(count_if(col("hour") == hour) for hour in range(_HOURS))).alias(
            "peers_by_hour"
        ),
        *(
            count_if(condition).alias(f"{name}_peers")
            for name, condition in _zero_cases().items()
        ),
        *quartiles,
    )


def score_items(features: DataFrame, model: DataFrame) -> DataFrame:
    """Score each item by its most anomalous feature, as a robust z-score relative to its peer group.

    `expected_cost` is the item's quantity times the group's median unit price. Items with no peer group score zero.
    """
    n_peers = col("peers")
    n_same_sign = when(col("blended_cost") < 0, col("negative_peers")).when(
        col("blended_cost") > 0, n_peers - col("negative_peers")
    )
    deviations = {
        **{name: _robust_z_score(name) for name in _MIN_SPREADS},
        "hour": _rarity_score(get("peers_by_hour", col("hour")), n_peers / _HOURS),
        "sign": _rarity_score(n_same_sign, n_peers / 2) * 2,
        **{
            name: when(
                condition,
                _rarity_score(greatest(col(f"{name}_peers") - 1, lit(0)), n_peers / 2)
                * _ZERO_WEIGHT,
            )
            for name, condition in _zero_cases().items()
        },
    }
    max_deviation = array_max(
        array(
            *(
                struct(value.alias("size"), lit(name).alias("name"))
                for name, value in deviations.items()
            )
        )
    )
    score = coalesce(
        col("worst.size") * n_peers / (n_peers + _SHRINKAGE_ITEMS), lit(0.0)
    )
    expected_cost = exp(get("unit_price_quartiles", 1) + col("log_quantity"))
    with_baselines = join_null_safe(features, model, _PEER_KEY).withColumn(
        "worst", max_deviation
    )
    return with_baselines.select(
        "line_item_id",
        "source_system",
        *_PEER_KEY,
        "usage_quantity",
        "blended_cost",
        when(col("negative_peers") > n_peers / 2, -expected_cost)
        .otherwise(expected_cost)
        .alias("expected_cost"),
        score.alias("score"),
        when(score > 0, col("worst.name")).alias("most_unusual"),
        (score >= SUSPECT_SCORE).alias("is_suspect"),
    )


def publish_scores(aws_items: DataFrame, output_dir: str) -> DataFrame:
    """Fit peer baselines on all items, write them as `model`, and score the items with the saved model."""
    features = item_features(aws_items)
    return score_items(
        features, publish_table(fit_peer_baselines(features), f"{output_dir}/model")
    )


def _zero_cases() -> dict[str, Column]:
    cost = col("blended_cost")
    quantity = col("usage_quantity")
    return {
        "no_charge": (cost == 0) & (quantity != 0),
        "no_usage": (quantity == 0) & (cost != 0),
    }


def _log_magnitude(value: Column) -> Column:
    magnitude = F.abs(value.cast("double"))
    return when(is_positive_finite(magnitude), log(magnitude))


def _robust_z_score(feature: str) -> Column:
    q1, median, q3 = (get(f"{feature}_quartiles", index) for index in range(3))
    spread = greatest((q3 - q1) / _IQR_TO_STDDEV_RATIO, lit(_MIN_SPREADS[feature]))
    return F.abs(col(f"log_{feature}") - median) / spread


def _rarity_score(observed_count: Column, expected_count: Column) -> Column:
    """Return the z-score at which the normal density, relative to its peak, equals the observed-to-expected ratio."""
    return sqrt(
        2 * greatest(log((expected_count + 1) / (observed_count + 1)), lit(0.0))
    )
