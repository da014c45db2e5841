"""Daily and monthly spend trend reports over the clean zone.

Each report first aggregates to one row per key and day or month. Window partition size is therefore bounded by
the number of calendar days, regardless of account size.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_append,
    asc,
    col,
    collect_list,
    dayofmonth,
    desc,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    stack,
    struct,
    unix_date,
    when,
)

from billfold.domain import (
    RANGE_DAYS,
    RED_THRESHOLD,
    SERIES_KEY,
    SERVICE_KEY,
    TOP_SERVICES,
)
from billfold.functions.dates import (
    DateRange,
    calendar_day_window,
    previous_month_value,
    month_start,
)
from billfold.functions.money import TOTAL_TYPE, ratio, total, total_or_zero
from billfold.operators.relations import scalar_aggregate
from billfold.sources.zones import filter_date_range


def monthly_change(clean: DataFrame) -> DataFrame:
    """Compare monthly spend per account and service with the previous calendar month."""
    monthly_spend = _monthly_service_spend(clean)
    with_previous = monthly_spend.withColumn(
        "previous_amount", previous_month_value(col("amount"), *SERVICE_KEY)
    )
    difference = col("amount") - col("previous_amount")
    return with_previous.withColumns(
        {
            "difference": difference,
            "growth": ratio(difference, F.abs("previous_amount")),
        }
    )


def running_totals(clean: DataFrame) -> DataFrame:
    """Compute month-to-date and rolling 7-day and 31-day spend per account, service and day."""
    daily_spend = clean.groupBy(*SERVICE_KEY, "start_date").agg(
        total_or_zero("amount").alias("amount")
    )
    service_window = calendar_day_window("start_date", *SERVICE_KEY)
    month_window = calendar_day_window(
        "start_date", *SERVICE_KEY, month_start("start_date")
    )
    # Apply the window with fewer partition keys first so the monthly window can reuse its shuffle.
    rolling_totals = daily_spend.withColumns(
        {
            "last_7_days": F.sum("amount").over(service_window.rangeBetween(-6, 0)),
            "last_31_days": F.sum("amount").over(
                service_window.rangeBetween(-RANGE_DAYS, 0)
            ),
        }
    )
    month_to_date = F.sum("amount").over(month_window).alias("month_to_date")
    return rolling_totals.select(
        *daily_spend.columns, month_to_date, "last_7_days", "last_31_days"
    )


def project_month_end(clean: DataFrame, as_of: date) -> DataFrame:
    """Project each account's month-end spend from its run rate through `as_of` and compare with the prior month."""
    this_month = DateRange.month(as_of)
    last_month = DateRange.month(this_month.first - timedelta(1))
    in_last_month = last_month.has_day("start_date")
    totals = (
        filter_date_range(clean, DateRange(last_month.first, as_of))
        .groupBy("source_system")
        .agg(
            _spend_where(~in_last_month).alias("month_to_date"),
            _spend_where(in_last_month & (dayofmonth("start_date") <= as_of.day)).alias(
                "previous_to_date"
            ),
            _spend_where(in_last_month).alias("previous_month"),
        )
    )
    projected = col("month_to_date").cast("double") * this_month.days / as_of.day
    previous_total = col("previous_month")
    return totals.withColumns(
        {
            "projected": projected,
            "projected_ratio": when(
                previous_total > 0, ratio(projected, previous_total)
            ),
        }
    )


def top_services_by_month(clean: DataFrame, count: int = TOP_SERVICES) -> DataFrame:
    """Rank the top `count` services by spend per account and month, rolling up the rest at rank `count + 1`."""
    group_keys = ["source_system", "month"]
    service_spend = _monthly_service_spend(clean)
    totals = service_spend.groupBy(group_keys).agg(
        total("amount").alias("whole_amount"), F.count("*").alias("all_services")
    )
    top_services = _top_n_per_group(
        service_spend, group_keys, [desc("amount"), asc("resource_group")], count
    )
    service_struct = struct(
        "place", "resource_group", "amount", lit(1).cast("bigint").alias("services")
    )
    top_summary = top_services.groupBy(group_keys).agg(
        collect_list(service_struct).alias("leaders"),
        total("amount").alias("listed_amount"),
    )
    remainder_struct = struct(
        lit(count + 1).alias("place"),
        lit(None).cast("string").alias("resource_group"),
        (col("whole_amount") - col("listed_amount")).cast(TOTAL_TYPE).alias("amount"),
        (col("all_services") - count).alias("services"),
    )
    return (
        top_summary.join(totals, group_keys)
        .select(
            *group_keys,
            inline(array_append("leaders", remainder_struct)),
            "whole_amount",
        )
        .where(col("services") > 0)
        .withColumn("share", ratio(col("amount"), col("whole_amount")))
        .drop("whole_amount")
    )


def find_top_cost_movers(
    clean: DataFrame, current_period: DateRange, count: int = TOP_SERVICES
) -> DataFrame:
    """Return each account's series with the largest absolute spend change from the previous period."""
    previous_period = current_period.previous()
    changes = (
        filter_date_range(clean, DateRange(previous_period.first, current_period.last))
        .groupBy(*SERIES_KEY)
        .agg(
            _spend_where(previous_period.has_day("start_date")).alias(
                "previous_amount"
            ),
            _spend_where(current_period.has_day("start_date")).alias("current_amount"),
        )
        .withColumn("difference", col("current_amount") - col("previous_amount"))
        .where(col("difference") != 0)
    )
    order_by = [F.abs("difference").desc(), asc("resource_group"), asc("region")]
    account_changes = changes.groupBy("source_system").agg(
        total("difference").alias("account_difference")
    )
    top_movers = _top_n_per_group(changes, ["source_system"], order_by, count).join(
        account_changes, "source_system"
    )
    return top_movers.select(
        "source_system", "place", *changes.columns[1:], "account_difference"
    )


def lifecycle_events(clean: DataFrame) -> DataFrame:
    """Return the months in which an account started, stopped or resumed paying for a service in a region."""
    month = col("month")
    next_month = add_months("month", 1)
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("month")
    active_months = (
        clean.where(col("amount") > 0)
        .groupBy(*SERIES_KEY, month_start("start_date").alias("month"))
        .agg(
            total("amount").alias("amount"),
            F.min("start_date").alias("first_day"),
            F.max("start_date").alias("last_day"),
        )
        .withColumns(
            {
                "before": lag(month).over(series_window),
                "after": lead(month).over(series_window),
            }
        )
    )
    start_event = when(isnull("before"), "started").when(
        add_months("before", 1) < month, "resumed"
    )
    next_month_in_range = next_month <= scalar_aggregate(clean, F.max("start_date"))
    stop_event = when(
        ~col("after").eqNullSafe(next_month) & next_month_in_range, "stopped"
    )
    events = active_months.withColumns(
        {"opening": start_event, "closing": stop_event}
    ).select(
        *SERIES_KEY,
        stack(
            lit(2), month, "opening", "first_day", next_month, "closing", "last_day"
        ).alias("month", "event", "event_day"),
        "amount",
    )
    return events.where(isnotnull("event"))


def threshold_streaks(clean: DataFrame, threshold: int = RED_THRESHOLD) -> DataFrame:
    """Find streaks of consecutive days on which an account's spend in a region was at or above `threshold`."""
    group_keys = ("source_system", "region")
    daily_spend = clean.groupBy(*group_keys, "start_date").agg(
        total("amount").alias("amount")
    )
    breach_days = daily_spend.where(col("amount") >= threshold)
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    streak_id = unix_date("start_date") - row_number().over(
        calendar_day_window("start_date", *group_keys)
    )
    return (
        breach_days.withColumn("streak", streak_id)
        .groupBy(*group_keys, "streak")
        .agg(
            F.min("start_date").alias("first_day"),
            F.max("start_date").alias("last_day"),
            F.count("*").cast("int").alias("red_days"),
            total("amount").alias("amount"),
            F.max("amount").alias("peak"),
        )
        .drop("streak")
    )


def _monthly_service_spend(clean: DataFrame) -> DataFrame:
    month = month_start("start_date").alias("month")
    return clean.groupBy(*SERVICE_KEY, month).agg(
        total_or_zero("amount").alias("amount")
    )


def _spend_where(condition: Column) -> Column:
    return total_or_zero(when(condition, col("amount")))


def _top_n_per_group(
    df: DataFrame, group_keys: list[str], order_by: list[Column], count: int
) -> DataFrame:
    """Return the top `count` rows per group. Spark applies the limit within each task before the shuffle."""
    rank = row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn("place", rank).where(col("place") <= count)
