"""Streaming spend metrics from line items: hourly totals, burn rate and threshold alerts.

Each `follow_` job stores its checkpoint and tables under `folder`. Sums are pre-aggregated within each task
before they reach the state store, so skew from a large account does not delay a micro-batch.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from billfold.domain import RED_THRESHOLD
from billfold.functions.dates import hours_between, utc_date
from billfold.functions.ledger import credit_amount
from billfold.functions.money import TOTAL_TYPE, or_zero, total, total_or_zero
from billfold.operators.ordered import OrderedGroups, sum_agg
from billfold.operators.relations import join_null_safe
from billfold.session import borrowed_settings, cached, materialize
from billfold.sources.folders import Folder
from billfold.streaming.arrivals import deduplicate_item_stream
from billfold.streaming.sinks import TOMBSTONE_COLUMN, LiveTable, start_stream

LATE_AFTER_HOURS = 24
BURN_PERIOD_HOURS = 24
BURN_STEP_HOURS = 6

_ALERT_KEY = ("source_system", "service", "usage_day")
# Per-timestamp cost rows are tiny in Parquet and each write task sorts its whole input by week, so use small splits.
_INSTANT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}


def hourly_spend(spark: SparkSession, folder: str) -> LiveTable:
    """Return the output table of `follow_hourly_spend`."""
    columns = f"""
        source_system string, service string, currency string, hour_start timestamp,
        line_count bigint, cost {TOTAL_TYPE}, net_cost {TOTAL_TYPE}, late_lines bigint
    """
    key = ("source_system", "service", "currency", "hour_start")
    return LiveTable.declare(
        Folder(spark, folder) / "hours", columns, key, utc_date("hour_start")
    )


def follow_hourly_spend(
    ledger: DataFrame, folder: str, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain GCP cost, before and after credits, per account, service, currency and usage hour."""
    charges = ledger.where(isnotnull("usage_start_time")).select(
        "source_system",
        col("service.description").alias("service"),
        "currency",
        window("usage_start_time", "1 hour")["start"].alias("hour_start"),
        "cost",
        credit_amount().alias("credit"),
        (hours_between("usage_start_time", "export_time") > LATE_AFTER_HOURS).alias(
            "is_late"
        ),
    )
    table = hourly_spend(ledger.sparkSession, folder)
    hourly_totals = charges.groupBy(*table.key).agg(
        count("*").alias("line_count"),
        total_or_zero("cost").alias("cost"),
        (total_or_zero("cost") + total("credit")).alias("net_cost"),
        count_if("is_late").alias("late_lines"),
    )
    return start_stream(
        hourly_totals, _make_upsert_handler(table), f"{folder}/checkpoint", interval
    )


def burn_rate(spark: SparkSession, folder: str) -> LiveTable:
    """Return the output table of `follow_burn_rate`."""
    columns = f"""
        source_system string, period_start timestamp, period_end timestamp,
        items bigint, cost {TOTAL_TYPE}, cost_per_hour double
    """
    key = ("source_system", "period_start")
    return LiveTable.declare(
        Folder(spark, folder) / "periods", columns, key, utc_date("period_start")
    )


def follow_burn_rate(
    aws_items: DataFrame, folder: str, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain each AWS account's spend over 24-hour windows that slide every six hours."""
    items = deduplicate_item_stream(
        aws_items.where(isnotnull("usage_start")),
        "source_system",
        "usage_start",
        "blended_cost",
    )
    sliding_window = window(
        "usage_start", f"{BURN_PERIOD_HOURS} hours", f"{BURN_STEP_HOURS} hours"
    )
    window_totals = (
        items.groupBy("source_system", sliding_window)
        .agg(count("*").alias("items"), total_or_zero("blended_cost").alias("cost"))
        .withColumns(
            {
                "period_start": col("window.start"),
                "period_end": col("window.end"),
                "cost_per_hour": col("cost").cast("double") / BURN_PERIOD_HOURS,
            }
        )
    )
    table = burn_rate(aws_items.sparkSession, folder)
    return start_stream(
        window_totals.drop("window"),
        _make_upsert_handler(table),
        f"{folder}/checkpoint",
        interval,
    )


def alerts(spark: SparkSession, folder: str) -> LiveTable:
    """Return the output table of `follow_threshold_alerts`."""
    columns = f"""
        source_system string, service string, usage_day date,
        crossed_at timestamp, cost_at_crossing {TOTAL_TYPE}, day_cost {TOTAL_TYPE}
    """
    return LiveTable.declare(
        Folder(spark, folder) / "alerts", columns, _ALERT_KEY, col("usage_day")
    )


def follow_threshold_alerts(
    aws_items: DataFrame,
    folder: str,
    threshold: int = RED_THRESHOLD,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain one alert per account, service and day whose running cost reaches `threshold`.

    A late item can change the crossing time, and a late refund can retract the alert. The cost per usage start
    timestamp is therefore stored too, and a day is re-evaluated whenever one of those costs changes.
    """
    spark = aws_items.sparkSession
    cost_key = (*_ALERT_KEY, "usage_start")
    columns = f"source_system string, service string, usage_day date, usage_start timestamp, cost {TOTAL_TYPE}"
    costs_table = LiveTable.declare(
        Folder(spark, folder) / "instants", columns, cost_key, col("usage_day")
    )
    # Rows are already evenly distributed by key and only this job reads them, so fewer files are not worth a shuffle.
    costs_table = replace(costs_table, rebalance=False)
    alerts_table = alerts(spark, folder)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Materialize: Spark recomputes a cached micro-batch when a plan references it twice, as the upsert does.
        updates_df = materialize(batch_df)
        has_existing_costs = not costs_table.is_empty()
        with borrowed_settings(spark, _INSTANT_SETTINGS):
            costs_table.upsert(updates_df)
        affected_costs = costs_table.read_partitions_of(updates_df)
        if has_existing_costs:
            affected_days = updates_df.select(*_ALERT_KEY).distinct()
            # Materialize because this is read twice: to detect skewed days and to evaluate the threshold.
            affected_costs = materialize(
                join_null_safe(
                    affected_costs.select(*updates_df.columns),
                    affected_days,
                    _ALERT_KEY,
                    "semi",
                )
            )
        with cached(threshold_crossings(affected_costs, threshold)) as crossings:
            alerts_table.upsert(
                crossings.withColumn(TOMBSTONE_COLUMN, isnull("crossed_at"))
            )

    billed_items = aws_items.dropna(subset=["usage_start", "blended_cost"])
    costs = (
        deduplicate_item_stream(
            billed_items, "source_system", "service", "usage_start", "blended_cost"
        )
        .withColumn("usage_day", utc_date("usage_start"))
        .groupBy(*cost_key)
        .agg(total("blended_cost").alias("cost"))
    )
    return start_stream(costs, process_batch, f"{folder}/checkpoint", interval)


def threshold_crossings(instants: DataFrame, threshold: int) -> DataFrame:
    """Find when each day's running cost first reaches `threshold`, if ever, given one `cost` per start timestamp."""
    daily_groups = OrderedGroups.of(instants, _ALERT_KEY, ["usage_start"]).look_back(
        earlier=sum_agg(col("cost"))
    )
    running_cost = or_zero(col("earlier").cast(TOTAL_TYPE)) + col("cost")
    first_crossing = F.min(
        when(col("running") >= threshold, struct("usage_start", "running"))
    )
    return (
        daily_groups.rows()
        .withColumn("running", running_cost)
        .groupBy(*_ALERT_KEY)
        .agg(
            first_crossing["usage_start"].alias("crossed_at"),
            first_crossing["running"].alias("cost_at_crossing"),
            total("cost").alias("day_cost"),
        )
    )


def _make_upsert_handler(table: LiveTable) -> Callable[[DataFrame, int], None]:
    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            table.upsert(batch_df)

    return process_batch
