"""Estimates from mergeable sketches and samples, for metrics that are expensive to compute exactly."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from billfold.domain import RANGE_DAYS, RED_THRESHOLD
from billfold.functions.dates import (
    DateRange,
    calendar_day_window,
    hours_between,
    month_start,
    utc_date,
)
from billfold.functions.money import ratio, total
from billfold.operators.line_items import deduplicate_items
from billfold.operators.relations import scalar_aggregate

# 2**14 registers give a standard error of 0.8% in at most 16 KB per account and day.
_SKETCH_BITS = 14
# A quantile's rank error is at most 1 / accuracy of its group's row count.
_QUANTILE_ACCURACY = 5_000
_RANDOM_BITS = 53


def build_resource_sketches(aws_items: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of resource IDs per account and day. Duplicates do not affect a sketch."""
    resource_usage = aws_items.dropna(subset=["resource_id", "usage_start"])
    # Hash the IDs first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("resource_id"), _SKETCH_BITS)
    return resource_usage.groupBy(
        "source_system", utc_date("usage_start").alias("usage_day")
    ).agg(sketch.alias("sketch"))


def estimate_rolling_active_resources(
    sketches: DataFrame, lookback_days: int = RANGE_DAYS
) -> DataFrame:
    """Estimate each account's distinct resource count per day and trailing window from daily sketches."""
    trailing_window = calendar_day_window("usage_day", "source_system").rangeBetween(
        -lookback_days, 0
    )
    return sketches.select(
        "source_system",
        "usage_day",
        hll_sketch_estimate("sketch").alias("day_resources"),
        hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)).alias(
            "range_resources"
        ),
    )


def estimate_active_resources(sketches: DataFrame, days: DateRange) -> DataFrame:
    """Estimate each account's distinct resource count over a date range from daily sketches."""
    resource_count = hll_sketch_estimate(hll_union_agg("sketch")).alias("resources")
    return (
        sketches.where(days.has_day("usage_day"))
        .groupBy("source_system")
        .agg(resource_count)
    )


def estimate_cost_quantiles(clean: DataFrame) -> DataFrame:
    """Estimate daily cost quantiles per service and month, across all accounts."""
    amounts = clean.where(isnotnull("amount")).withColumn(
        "amount", col("amount").cast("double")
    )
    return amounts.groupBy(
        "resource_group", month_start("start_date").alias("month")
    ).agg(
        count("*").alias("value_count"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        *_quantiles("amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
    )


def estimate_export_lag(ledger: DataFrame) -> DataFrame:
    """Estimate quantiles of the lag in hours between usage end and export, per GCP service."""
    lags = ledger.dropna(subset=["usage_end_time", "export_time"]).select(
        col("service.description").alias("service"),
        hours_between("usage_end_time", "export_time").alias("hours"),
    )
    return lags.groupBy("service").agg(
        count("*").alias("line_count"),
        F.max("hours").alias("max_hours"),
        count_if(col("hours") > 24).alias("over_24_hours"),
        *_quantiles("hours", {"p50_hours": 0.5, "p95_hours": 0.95, "p99_hours": 0.99}),
    )


def find_costliest_resources(
    aws_items: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find resources that each account for at least `min_share` of all positive AWS spend.

    Deduplicating redelivered items already requires a full shuffle, and aggregating per resource is cheap
    by comparison. A frequency sketch would save little, so the estimates are computed exactly.
    """
    positive_charges = aws_items.where(
        isnotnull("resource_id") & (col("blended_cost") > 0)
    )
    resource_costs = (
        deduplicate_items(
            positive_charges, "source_system", "resource_id", "blended_cost"
        )
        .groupBy("source_system", "resource_id")
        .agg(total("blended_cost").alias("estimated_cost"))
    )
    total_cost = scalar_aggregate(resource_costs, total("estimated_cost"))
    shares = resource_costs.withColumns(
        {
            "estimated_share": ratio(col("estimated_cost"), total_cost),
            "total_cost": total_cost,
        }
    )
    # The tolerance prevents floating-point error from excluding a resource exactly at the threshold.
    return shares.where(col("estimated_share") >= min_share * (1 - 1e-12))


def draw_audit_sample(
    aws_items: DataFrame, certainty_threshold: float = RED_THRESHOLD, seed: int = 0
) -> DataFrame:
    """Sample line items with probability proportional to absolute cost.

    Items at or above `certainty_threshold` are always included. Sampling hashes the item ID, so it is
    deterministic and duplicates are kept or dropped together: only the sample is shuffled for deduplication.
    The sum of `weighted_cost` is an unbiased estimate of total spend.
    """
    cost = col("blended_cost").cast("double")
    probability = least(F.abs(cost) / certainty_threshold, lit(1.0))
    uniform_hash = (
        pmod(xxhash64(lit(seed), "line_item_id"), 2**_RANDOM_BITS) / 2**_RANDOM_BITS
    )
    sampled_items = aws_items.where(
        (col("blended_cost") != 0) & (uniform_hash < probability)
    )
    return deduplicate_items(
        sampled_items, "source_system", "blended_cost"
    ).withColumns({"probability": probability, "weighted_cost": cost / probability})


def _quantiles(column: str, levels: Mapping[str, float]) -> list[Column]:
    estimates = percentile_approx(column, list(levels.values()), _QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(levels)]
