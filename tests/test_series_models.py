"""Test per-series statistics against naive reference implementations that use exact fractions."""

from collections import defaultdict
from fractions import Fraction
from statistics import mean, pvariance

import pytest

from billfold.domain import SERIES_KEY, SERVICE_KEY
from billfold.models import queries, series
from billfold.sources.tables import CLEAN_SPENDINGS
from tests.building import cost, make_costs_df, may_date, collect_dicts, values


def create_daily_costs_df(spark, amounts):
    return make_costs_df(
        spark, (cost(day, amount) for day, amount in enumerate(amounts, 1))
    )


def close_to(number):
    return pytest.approx(float(number), rel=1e-12, abs=0)


def collect_series_by_key(spark, data_dir, key_columns):
    totals_by_key = defaultdict(lambda: defaultdict(Fraction))
    for row in collect_dicts(
        CLEAN_SPENDINGS.read(spark, data_dir).dropna(subset="amount")
    ):
        totals_by_key[tuple(row[column] for column in key_columns)][
            row["start_date"]
        ] += Fraction(row["amount"])
    return {
        key: sorted(daily_totals.items())
        for key, daily_totals in sorted(totals_by_key.items())
    }


def reference_sigma_clipping(amounts):
    retained, iterations = amounts, 0
    while True:
        mean_amount, variance = mean(retained), pvariance(retained)
        inliers = [
            amount for amount in retained if (amount - mean_amount) ** 2 <= 9 * variance
        ]
        if inliers == retained:
            return (
                iterations,
                len(retained),
                len(amounts) - len(retained),
                mean_amount,
                variance**0.5,
                sum(amounts) - sum(retained),
            )
        retained, iterations = inliers, iterations + 1


def squared_error(points):
    return pvariance([amount for _, amount in points]) * len(points)


def reference_binary_segmentation(points, min_gain):
    candidates = [
        (squared_error(points[:split]) + squared_error(points[split:]), split)
        for split in range(7, len(points) - 6)
    ]
    if not candidates or squared_error(points) - min(candidates)[0] <= min_gain:
        return [points]
    split = min(candidates)[1]
    return reference_binary_segmentation(
        points[:split], min_gain
    ) + reference_binary_segmentation(points[split:], min_gain)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_sigma_clipping_matches_reference(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    expected = [
        (
            *key,
            *map(close_to, reference_sigma_clipping([amount for _, amount in points])),
        )
        for key, points in collect_series_by_key(spark, data_dir, SERIES_KEY).items()
    ]
    assert values(queries.spend_baseline_clipping(spark, data_dir), "*") == expected


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_change_points_match_reference(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    expected = [
        (
            *key,
            segment_number,
            segment[0][0],
            segment[-1][0],
            len(segment),
            close_to(mean(dict(segment).values())),
        )
        for key, points in collect_series_by_key(spark, data_dir, SERVICE_KEY).items()
        for segment_number, segment in enumerate(
            reference_binary_segmentation(points, squared_error(points) / 10), 1
        )
    ]
    assert values(queries.spend_change_points(spark, data_dir), "*") == expected


def test_amount_at_exactly_three_sigma_is_not_clipped(spark):
    assert values(
        series.clipped_baselines(create_daily_costs_df(spark, [0.1] * 9 + [0.7])),
        "removed_days",
    ) == [(0,)]
    clipped_df = series.clipped_baselines(
        create_daily_costs_df(spark, [0.1] * 10 + [0.7, None])
    )
    assert values(clipped_df, "kept_days", "baseline", "spread", "removed_amount") == [
        (10, 0.1, 0, 0.7)
    ]


def test_segmentation_picks_earliest_tied_split_and_does_not_split_constant_series(
    spark,
):
    assert values(
        series.level_segments(
            create_daily_costs_df(spark, [0] * 7 + [0.1] + [0.2] * 7)
        ),
        "last_day",
    ) == [
        (may_date(7),),
        (may_date(15),),
    ]
    assert values(
        series.level_segments(create_daily_costs_df(spark, [0.1] * 30)), "points"
    ) == [(30,)]


def test_any_deviation_from_constant_history_is_an_anomaly(spark):
    baseline = "123456789.1"
    anomalies_df = series.anomalies(
        create_daily_costs_df(spark, [baseline] * 15 + [baseline + "000000001"])
    )
    assert values(
        anomalies_df, "start_date", "history_days", "spread", "direction"
    ) == [(may_date(16), 15, 0, "up")]


@pytest.mark.parametrize(
    ("amount", "count"),
    [("0.8", 0), ("0.8000000001", 1), ("0.2", 0), ("0.1999999999", 1)],
)
def test_amount_at_exactly_three_sigma_is_not_an_anomaly(spark, amount, count):
    # This history has a mean of 0.5 and a sample standard deviation of 0.1.
    assert (
        series.anomalies(
            create_daily_costs_df(spark, [0.4, 0.6] * 7 + [0.5, amount])
        ).count()
        == count
    )


def test_linear_trend_is_fitted_against_calendar_days(spark):
    rising_costs_df = make_costs_df(
        spark, (cost(day * day, 5 + 2 * day * day) for day in range(14))
    )
    assert values(
        series.linear_trends(rising_costs_df), "slope", "fitted_last", "r_squared"
    ) == [pytest.approx((2, 343, 1))]
    assert values(
        series.linear_trends(create_daily_costs_df(spark, [0.1] * 14)),
        "slope",
        "r_squared",
    ) == [(0, None)]
