"""Tests for the money and date helpers."""

import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.functions import col

from billfold.functions.dates import DateRange, utc_date, utc_hour
from billfold.functions.money import MONEY_TYPE, prorate, total
from tests.building import at, make_df, may_date, values


def test_arithmetic_on_totals_preserves_precision(spark):
    df = make_df(
        spark,
        f"amount {MONEY_TYPE}",
        ({"amount": Decimal(text)} for text in ["0.1", "0.2", "-0.3", "1e-10"]),
    )
    totals_df = df.agg(total("amount").alias("once")).withColumn(
        "twice", col("once") + col("once")
    )
    assert values(totals_df, "once", "twice") == [(Decimal("1e-10"), Decimal("2e-10"))]


def test_prorate_rounds_half_up_at_any_magnitude(spark):
    rng = random.Random(1)
    cases = [
        (1, 1, 2),
        (-1, 1, 2),
        (10**28 - 1, 86_400 * 10**6, 31 * 86_400 * 10**6),
        (1, 4_999_999, 10**7),
    ]
    for _ in range(200):
        denominator = rng.randrange(1, 10 ** rng.randrange(1, 15))
        magnitude = 10 ** rng.randrange(1, 29)
        cases.append(
            (
                rng.randrange(1 - magnitude, magnitude),
                rng.randrange(denominator + 1),
                denominator,
            )
        )
    df = make_df(
        spark,
        f"case int, amount {MONEY_TYPE}, part bigint, whole bigint",
        (
            {
                "case": case_id,
                "amount": Decimal(f"{unscaled}e-10"),
                "part": numerator,
                "whole": denominator,
            }
            for case_id, (unscaled, numerator, denominator) in enumerate(cases)
        ),
    )
    prorated_df = df.withColumn(
        "share", prorate(col("amount"), col("part"), col("whole"))
    )
    for (unscaled, numerator, denominator), (_, share) in zip(
        cases, values(prorated_df, "case", "share"), strict=True
    ):
        rounded = math.floor(
            Fraction(abs(unscaled) * numerator, denominator) + Fraction(1, 2)
        )
        assert share == Decimal(f"{-rounded if unscaled < 0 else rounded}e-10")


def test_date_helpers_use_utc_regardless_of_session_time_zone(spark, far_time_zone):
    df = make_df(
        spark, "moment timestamp", [{"moment": at(2)}, {"moment": at(1, 23.99)}]
    )
    date_parts_df = df.select(
        utc_date("moment").alias("day"), utc_hour("moment").alias("hour")
    )
    assert values(date_parts_df, "day", "hour") == [(may_date(1), 23), (may_date(2), 0)]
    assert values(
        df.where(DateRange(may_date(1), may_date(1)).has_instant("moment")), "moment"
    ) == [(at(1, 23.99),)]


def test_date_ranges():
    last_30_days = DateRange.trailing(date(2024, 3, 15))
    assert (last_30_days.first, last_30_days.days) == (date(2024, 2, 14), 31)
    assert last_30_days.previous() == DateRange(date(2024, 1, 14), date(2024, 2, 13))
    assert DateRange.month(date(2024, 2, 10)).days == 29
    assert DateRange.month_before_run(date(2024, 3, 1)).days == 0
    assert DateRange.month_before_run(date(2024, 3, 31)) == DateRange(
        date(2024, 3, 1), date(2024, 3, 30)
    )
