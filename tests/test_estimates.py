"""Tests that approximate results stay within their stated error bounds."""

from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, timestamp_add

from billfold.functions.dates import DateRange
from billfold.reports import estimates, queries
from billfold.sources.tables import AWS_LINE_ITEMS, CLEAN_SPENDINGS, GCP_LINE_ITEMS
from tests.building import at, make_df, may_date, collect_dicts, values


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantile(estimate, observations, probability):
    observations = np.array(observations)
    assert estimate in observations
    assert (observations < estimate).mean() <= probability + 0.001 and (
        observations <= estimate
    ).mean() >= probability - 0.001


def test_approx_active_resources_within_error_bound(spark, data_dir):
    daily_resources = defaultdict(lambda: defaultdict(set))
    for item in collect_dicts(
        AWS_LINE_ITEMS.read(spark, data_dir).dropna(
            subset=["resource_id", "usage_start"]
        )
    ):
        daily_resources[item["source_system"]][item["usage_start"].date()].add(
            item["resource_id"]
        )
    result = values(queries.approx_active_resources(spark, data_dir), "*")
    assert len(result) == sum(map(len, daily_resources.values()))
    for account, day, daily_count, trailing_count in result:
        trailing_id_sets = (
            ids
            for usage_day, ids in daily_resources[account].items()
            if 0 <= (day - usage_day).days <= 30
        )
        assert daily_count == pytest.approx(
            len(daily_resources[account][day]), rel=0.03
        )
        assert trailing_count == pytest.approx(
            len(set().union(*trailing_id_sets)), rel=0.03
        )


def test_daily_sketches_estimate_high_cardinality_over_date_range(spark):
    items_df = spark.range(300_000).select(
        lit("acme").alias("source_system"),
        (col("id") % 150_000).cast("string").alias("resource_id"),
        timestamp_add("day", floor(col("id") / 100_000), lit(at(1))).alias(
            "usage_start"
        ),
    )
    result_df = estimates.estimate_active_resources(
        estimates.build_resource_sketches(items_df), DateRange(may_date(2), may_date(3))
    )
    assert result_df.first().resources == pytest.approx(150_000, rel=0.03)


def test_approx_cost_quantiles_within_error_bound(spark, data_dir):
    amounts_by_service_month = defaultdict(list)
    for row in collect_dicts(
        CLEAN_SPENDINGS.read(spark, data_dir).dropna(subset="amount")
    ):
        amounts_by_service_month[
            row["resource_group"], row["start_date"].replace(day=1)
        ].append(float(row["amount"]))
    result = values(queries.approx_cost_quantiles(spark, data_dir), "*")
    assert len(result) == len(amounts_by_service_month)
    for service, month, count, min_amount, max_amount, *quantiles in result:
        amounts = amounts_by_service_month[service, month]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            min(amounts),
            max(amounts),
        )
        for estimate, probability in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            assert_quantile(estimate, amounts, probability)


def test_approx_export_lag_within_error_bound(spark, data_dir):
    lags_by_service = defaultdict(list)
    items_df = GCP_LINE_ITEMS.read(spark, data_dir).dropna(
        subset=["usage_end_time", "export_time"]
    )
    for service, usage_end_time, export_time in values(
        items_df, "service.description", "usage_end_time", "export_time"
    ):
        lags_by_service[service].append(
            (export_time - usage_end_time) / (at(1, 1) - at(1))
        )
    result = values(queries.approx_export_lag(spark, data_dir), "*")
    assert len(result) == len(lags_by_service)
    for service, count, max_lag, late_count, *quantiles in result:
        lags = lags_by_service[service]
        assert (count, max_lag, late_count) == (
            len(lags),
            max(lags),
            sum(hours > 24 for hours in lags),
        )
        for estimate, probability in zip(quantiles, (0.5, 0.95, 0.99), strict=True):
            assert_quantile(estimate, lags, probability)


def test_audit_sample_includes_all_large_items_and_estimates_total(spark, data_dir):
    items_df = AWS_LINE_ITEMS.read(spark, data_dir)
    population = (
        items_df.where("blended_cost != 0")
        .selectExpr("line_item_id", "double(blended_cost)")
        .distinct()
    )
    population = population.toPandas()
    sample = queries.cost_weighted_sample(spark, data_dir).toPandas()
    inclusion_prob = np.minimum(population.blended_cost.abs() / 80, 1)
    margin = 4 * np.sqrt((inclusion_prob * (1 - inclusion_prob)).sum())
    assert (
        set(population.line_item_id[inclusion_prob == 1])
        <= set(sample.line_item_id)
        <= set(population.line_item_id)
    )
    assert sample.line_item_id.is_unique and len(sample) == pytest.approx(
        inclusion_prob.sum(), abs=margin
    )
    assert sample.weighted_cost.sum() == pytest.approx(
        population.blended_cost.sum(), abs=80 * margin
    )
    resampled_df = estimates.draw_audit_sample(items_df.union(items_df).repartition(3))
    assert values(resampled_df, "line_item_id") == sorted(
        (item_id,) for item_id in sample.line_item_id
    )


def test_costliest_resources_share_threshold_is_inclusive(spark):
    rows = [
        {
            "line_item_id": item_id,
            "source_system": "acme",
            "resource_id": resource_id,
            "blended_cost": Decimal(amount),
        }
        for item_id, (resource_id, amount) in enumerate(
            [("a", "0.7"), ("b", "0.69"), ("c", "698.61"), ("b", "-5")]
        )
    ]
    costliest_df = estimates.find_costliest_resources(
        make_df(spark, AWS_LINE_ITEMS.schema, rows * 2)
    )
    assert values(costliest_df, "resource_id", "total_cost") == [("a", 700), ("c", 700)]
