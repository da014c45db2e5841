"""Audits of how restatements and conflicting amounts affect reported spend."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    isnotnull,
    lag,
    last_day,
    lit,
    when,
)

from billfold.domain import CLEAN_KEY, FETCH_HOUR
from billfold.functions.dates import (
    timestamp_literal,
    month_start,
    start_of_day,
    utc_date,
)
from billfold.functions.money import ratio, total, total_or_zero
from billfold.operators import gcp
from billfold.operators.line_items import deduplicate_items
from billfold.operators.versions import (
    TIE_BREAK,
    unpack_sort_key,
    filter_keyed_versions,
    ascending_sort_key,
    latest_first_sort_key,
)
from billfold.session import materialize

_AWS_TIE_BREAK = ("end_date", "amount")


def compute_gcp_spend_loss(lines: DataFrame) -> DataFrame:
    """Compare billed spend with what remains after each pick-one deduplication step, per account and month."""
    daily_totals = gcp.roll_up_by_day(
        gcp.deduplicate_lines_with_stats(lines), total("newest_cost").alias("billed")
    )
    key_totals = (
        filter_keyed_versions(daily_totals)
        .groupBy(*CLEAN_KEY)
        .agg(
            total("billed").alias("billed"),
            total("amount").alias("after_line_pick"),
            F.min(ascending_sort_key(*TIE_BREAK))["amount"].alias("in_clean"),
        )
    )
    monthly_totals = key_totals.groupBy(
        "source_system", month_start("start_date").alias("month")
    ).agg(
        *(
            total_or_zero(stage).alias(stage)
            for stage in ("billed", "after_line_pick", "in_clean")
        )
    )
    return monthly_totals.withColumn("lost", col("billed") - col("in_clean"))


def aws_unfetched_spend(
    aws_items: DataFrame, fetch_hour: int = FETCH_HOUR
) -> DataFrame:
    """Return the AWS spend that month-to-date ingestion never fetches, per account and month.

    Each run requests the current month through the previous day, so a month is last fetched on its final
    day. That run misses the final day itself and any items for earlier days that are issued after the fetch.
    """
    cost = col("blended_cost")
    day = utc_date("usage_start")
    last_fetch = start_of_day(last_day(day)) + lit(timedelta(hours=fetch_hour))
    miss_reason = when(day == last_day(day), "on_last_day").when(
        col("issued_at") > last_fetch, "issued_late"
    )
    billed = aws_items.where(isnotnull("usage_start")).withColumns(
        {"month": month_start(day), "missed": miss_reason}
    )
    monthly_totals = (
        deduplicate_items(billed, "source_system", "month", "missed", "blended_cost")
        .groupBy("source_system", "month")
        .agg(
            total_or_zero(cost).alias("billed"),
            total_or_zero(when(col("missed") == "on_last_day", cost)).alias(
                "on_last_day"
            ),
            total_or_zero(when(col("missed") == "issued_late", cost)).alias(
                "issued_late"
            ),
        )
    )
    unfetched = col("on_last_day") + col("issued_late")
    return monthly_totals.withColumns(
        {"unfetched": unfetched, "unfetched_share": ratio(unfetched, col("billed"))}
    )


def compute_drift_by_age(cost_groups: DataFrame) -> DataFrame:
    """Compute the frequency and size of AWS restatements per account and age in days."""
    amount = F.min(ascending_sort_key(*_AWS_TIE_BREAK))["amount"].alias("amount")
    versions = (
        filter_keyed_versions(cost_groups.where(isnotnull("amount")))
        .groupBy(*CLEAN_KEY, "delivered_at")
        .agg(amount)
    )
    # Each key now has one row per fetch of its account.
    previous_amount = lag("amount").over(
        Window.partitionBy(*CLEAN_KEY).orderBy("delivered_at")
    )
    changes = versions.withColumn("change", col("amount") - previous_amount).where(
        isnotnull("change")
    )
    age_days = datediff(utc_date("delivered_at"), "start_date").alias("age_days")
    return changes.groupBy("source_system", age_days).agg(
        count("*").alias("comparisons"),
        count_if(col("change") != 0).alias("changed"),
        total("change").alias("net_change"),
        total(F.abs("change")).alias("absolute_change"),
    )


def find_stale_keys(cost_groups: DataFrame) -> DataFrame:
    """Find daily costs that an upsert retains even though later AWS deliveries for the same day omit them."""
    account_day_key = ["source_system", "start_date"]
    versions = materialize(
        filter_keyed_versions(cost_groups).select(
            *CLEAN_KEY, "delivered_at", *_AWS_TIE_BREAK
        )
    )
    latest_versions = (
        versions.withColumnRenamed("delivered_at", "last_seen_at")
        .groupBy(*CLEAN_KEY)
        .agg(
            F.min(latest_first_sort_key("last_seen_at", _AWS_TIE_BREAK)).alias("winner")
        )
        .select(*CLEAN_KEY, *unpack_sort_key("winner", "amount", "last_seen_at"))
    )
    latest_first_window = Window.partitionBy(account_day_key).orderBy(
        desc("last_seen_at")
    )
    outdated_deliveries = (
        versions.select(*account_day_key, col("delivered_at").alias("last_seen_at"))
        .distinct()
        .withColumns(
            {
                "day_seen_at": F.max("last_seen_at").over(latest_first_window),
                "missed_deliveries": count("*").over(latest_first_window) - 1,
            }
        )
        .where(col("missed_deliveries") > 0)
    )
    stale_keys = latest_versions.join(
        outdated_deliveries, [*account_day_key, "last_seen_at"]
    )
    return stale_keys.select(
        *latest_versions.columns, "day_seen_at", "missed_deliveries"
    )


def compare_spend_as_of(conform: DataFrame, cutoff: datetime) -> DataFrame:
    """Compare each account's monthly spend as of `cutoff` with its current value."""
    sort_key = latest_first_sort_key("updated_at")
    version_pairs = (
        filter_keyed_versions(conform)
        .groupBy(*CLEAN_KEY)
        .agg(
            F.min(when(col("updated_at") <= timestamp_literal(cutoff), sort_key)).alias(
                "then"
            ),
            F.min(sort_key).alias("now"),
        )
    )
    monthly_totals = version_pairs.groupBy(
        "source_system", month_start("start_date").alias("month")
    ).agg(
        count("then").alias("keys_then"),
        count("now").alias("keys_now"),
        total_or_zero("then.row.amount").alias("amount_then"),
        total_or_zero("now.row.amount").alias("amount_now"),
    )
    return monthly_totals.withColumn(
        "difference", col("amount_now") - col("amount_then")
    )
