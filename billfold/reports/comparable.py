"""Daily spend normalized for comparison through currency conversion and amortization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    timestamp_micros,
    try_divide,
    unix_date,
    unix_micros,
    when,
)

from billfold.domain import AWS, GCP
from billfold.functions.dates import MICROS_PER_DAY, utc_date
from billfold.functions.ledger import is_positive_finite
from billfold.functions.money import TOTAL_TYPE, prorate, total, total_or_zero
from billfold.operators.line_items import deduplicate_items
from billfold.operators.ordered import OrderedGroups, nearest_non_null_agg
from billfold.operators.relations import union_all
from billfold.session import materialize

_EXCHANGE_RATE_KEY = ["currency", "usage_start_time"]


def daily_spend_in_usd(aws_items: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return daily spend per account in US dollars, before GCP credits.

    A GCP charge without a valid exchange rate falls back to the latest rate for its currency, from any account,
    at or before its start time. If none exists, it is counted as `unconverted` and excluded from the total.
    """
    billed = aws_items.dropna(subset=["usage_start", "blended_cost"])
    aws_costs = deduplicate_items(
        billed, "source_system", "usage_start", "blended_cost"
    ).select(
        lit(AWS).alias("provider"),
        "source_system",
        "usage_start",
        col("blended_cost").alias("usd"),
    )
    gcp_costs = _with_exchange_rates(ledger).select(
        lit(GCP).alias("provider"),
        "source_system",
        col("usage_start_time").alias("usage_start"),
        _to_usd(col("cost"), coalesce("rate", "borrowed_rate")).alias("usd"),
        "borrowed_rate",
    )
    return (
        union_all([aws_costs, gcp_costs])
        .groupBy(
            "provider", "source_system", utc_date("usage_start").alias("usage_day")
        )
        .agg(
            total_or_zero("usd").alias("cost_usd"),
            count("*").alias("items"),
            count("borrowed_rate").alias("borrowed_rates"),
            count_if(isnull("usd")).alias("unconverted"),
        )
    )


def amortize_daily_costs(aws_items: DataFrame) -> DataFrame:
    """Return daily AWS cost per account and service, prorating each item over its usage period.

    An item without a valid end time is assigned to its start day. For comparison, `billed_cost` assigns
    every item to its start day.
    """
    billed = aws_items.dropna(subset=["usage_start", "blended_cost"])
    items = deduplicate_items(
        billed, "source_system", "service", "usage_start", "usage_end", "blended_cost"
    )
    start = unix_micros("usage_start")
    end = greatest(unix_micros("usage_end"), start + 1)
    first_day, last_day = (
        unix_date(utc_date(timestamp_micros(micros))) for micros in (start, end - 1)
    )
    day_start = col("day").cast("bigint") * MICROS_PER_DAY
    overlap = least(end, day_start + MICROS_PER_DAY) - greatest(start, day_start)
    item_days = items.withColumn(
        "day", explode(sequence(first_day, last_day))
    ).withColumns(
        {
            "overlap": overlap,
            "duration": end - start,
            "is_first": col("day") == first_day,
        }
    )
    cost = col("blended_cost")
    return item_days.groupBy(
        "source_system", "service", date_from_unix_date("day").alias("usage_day")
    ).agg(
        total(prorate(cost, col("overlap"), col("duration"))).alias("amortized_cost"),
        total_or_zero(when(col("is_first"), cost)).alias("billed_cost"),
        count("*").alias("items"),
    )


def _with_exchange_rates(ledger: DataFrame) -> DataFrame:
    """Return ledger charges with their own valid `rate`, or a forward-filled fallback in `borrowed_rate`.

    The as-of lookup runs over one row per currency and timestamp, and is joined only to charges without a rate.
    """
    raw_rate = col("currency_conversion_rate")
    line_items = ledger.where(isnotnull("usage_start_time")).select(
        "source_system",
        *_EXCHANGE_RATE_KEY,
        "cost",
        when(is_positive_finite(raw_rate), raw_rate).alias("rate")
    )
    rate_history = (
        line_items.where(isnotnull("currency"))
        .groupBy(_EXCHANGE_RATE_KEY)
        .agg(F.max("rate").alias("rate"), bool_or(isnull("rate")).alias("is_needed"))
    )
    fallback_rates = (
        OrderedGroups.of(materialize(rate_history), ["currency"], ["usage_start_time"])
        .look_back(earlier_rate=nearest_non_null_agg(col("rate")))
        .rows()
        .where("is_needed")
        .select(
            *_EXCHANGE_RATE_KEY, coalesce("rate", "earlier_rate").alias("borrowed_rate")
        )
    )
    charges = line_items.where(isnotnull("cost"))
    charges_with_fallback = charges.where(isnull("rate")).join(
        fallback_rates, _EXCHANGE_RATE_KEY, "left"
    )
    return union_all([charges.where(isnotnull("rate")), charges_with_fallback])


def _to_usd(cost: Column, rate: Column) -> Column:
    return when(rate == 1, cost).otherwise(
        try_divide(cost.cast("double"), rate).try_cast(TOTAL_TYPE)
    )
