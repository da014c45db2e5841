"""Backfill GCP history with the same result as running one lossless load per week."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    greatest,
    lit,
    unix_micros,
    when,
)

from billfold.domain import CLEAN_KEY, GCP, GcpMode
from billfold.functions.dates import DateRange, start_of_day, utc_date, week_start
from billfold.functions.money import total
from billfold.operators import gcp
from billfold.operators.upsert import upsert
from billfold.operators.validation import filter_valid
from billfold.plans import steps
from billfold.plans.loads import Stage, load
from billfold.plans.scope import Scope
from billfold.quality.landed import require_valid
from billfold.sources.landing import Landing
from billfold.sources.zones import Zones


def backfill_gcp(
    landing: Landing,
    zones: Zones,
    run_time: datetime,
    date_range: DateRange | None = None,
    *,
    strict: bool = False
) -> None:
    """Backfill the clean zone as if weekly loads had run over the delivery dates in `date_range` (default: all).

    Each weekly load includes everything delivered up to its end. A new row's `created_at` is backdated to
    the Monday of the week that inserts it. Rerun an interrupted backfill to resume it. With `strict`, invalid
    input raises `InvalidInputError` before anything is written.
    """
    deliveries, first_week = landing.read(GCP), None
    if date_range is not None:
        in_range = deliveries.where(date_range.has_instant("delivered_at"))
        first_week = in_range.agg(week_start(utc_date(F.min("delivered_at")))).first()[
            0
        ]
        if first_week is None:
            return
        deliveries = deliveries.where(utc_date("delivered_at") <= lit(date_range.last))
    scope = Scope([GCP])
    checks = [require_valid] if strict else []

    with zones.writing():
        load(
            deliveries,
            zones,
            run_time,
            scope=scope,
            mode=GcpMode.LOSSLESS,
            through=Stage.CONFORM,
            checks=checks,
        )
        pending_batches = steps.find_unmerged_batches(zones, scope)
        if not pending_batches:
            return
        lines = filter_valid(zones.gcp_lines.read())
        updates = replay_weekly_loads(lines, first_week).withColumns(
            {
                "inserted_at": start_of_day("first_week"),
                "provider": lit(GCP),
                "revision": lit(pending_batches[-1]),
            }
        )
        zones.clean.replace_partitions(
            upsert(zones.clean.read_partitions_of(lines), updates, run_time)
        )
        steps.mark_merged(zones, pending_batches, scope)


def replay_weekly_loads(lines: DataFrame, first_week: date | None = None) -> DataFrame:
    """Compute the result of successive weekly upserts of `lines` per clean key, in a single pass.

    A charge is current from its delivery week until the week in which its usage hour is redelivered.
    A key is inserted in the earliest week of its charges, which sets end_date and tags. Its final update comes
    from the charges superseded last, or never. Deliveries before `first_week` are assigned to that week.
    """
    week = greatest(week_start(utc_date("delivered_at")), lit(first_week).cast("date"))
    later_deliveries_window = (
        Window.partitionBy(*gcp.HOUR_KEY)
        .orderBy(unix_micros("delivered_at").desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    charges = (
        gcp.aggregate_charges_by_delivery(lines)
        .withColumn("week", week)
        .withColumn(
            "replaced_in",
            coalesce(F.min("week").over(later_deliveries_window), lit(date.max)),
        )
        .where(col("replaced_in") > col("week"))
    )
    period_totals = (
        gcp.with_clean_key(charges)
        .groupBy(*CLEAN_KEY, "week", "replaced_in")
        .agg(
            total("cost").alias("cost"),
            F.sum("lines").alias("lines"),
            F.max("usage_end").alias("usage_end"),
            F.max("delivered_at").alias("delivered_at"),
            collect_set("project_id").alias("projects"),
        )
    )
    key_window = Window.partitionBy(*CLEAN_KEY)
    flagged = period_totals.withColumns(
        {
            "in_first": col("week") == F.min("week").over(key_window),
            "in_last": col("replaced_in") == F.max("replaced_in").over(key_window),
        }
    )
    in_first_load = col("in_first")
    in_last_load = col("in_last")
    initial_projects = array_distinct(
        flatten(collect_list(when(in_first_load, col("projects"))))
    )
    return flagged.groupBy(*CLEAN_KEY).agg(
        F.min("week").alias("first_week"),
        utc_date(F.max(when(in_first_load, col("usage_end")))).alias("end_date"),
        gcp.format_project_ids(initial_projects).alias("tags"),
        total(when(in_last_load, col("cost"))).alias("amount"),
        F.sum(when(in_last_load, col("lines"))).alias("line_count"),
        F.max(when(in_last_load, col("delivered_at"))).alias("version_at"),
    )
