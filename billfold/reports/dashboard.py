"""The spend dashboard's three panels and its published tables.

Amounts are summed without currency conversion, so a total over several accounts may mix currencies.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    desc_nulls_first,
    element_at,
    grouping,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from billfold.domain import PANEL_ROWS, SERVICE_KEY, TOP_SERVICES
from billfold.functions.dates import DateRange
from billfold.functions.money import ratio, total
from billfold.operators.relations import scalar_aggregate, union_all
from billfold.sources.storage import publish_table
from billfold.sources.zones import filter_date_range

# Columns that identify a series in a time-series panel.
_SERIES_KEY = ("source_system", "region")


def spend_by_region_and_day(clean: DataFrame) -> DataFrame:
    """Build the first panel: daily spend per account and region, over all history."""
    daily_spend = clean.groupBy(*_SERIES_KEY, col("start_date").alias("time")).agg(
        total("amount").alias("value")
    )
    return daily_spend.select("value", *_SERIES_KEY, "time")


def spend_by_account(clean: DataFrame) -> DataFrame:
    """Build the second panel: all-time spend per account."""
    return (
        clean.groupBy("source_system")
        .agg(total("amount").alias("sum"))
        .select("sum", "source_system")
    )


def spend_by_account_with_total(clean: DataFrame) -> DataFrame:
    """Build the second panel with a grand-total row and each row's share of that total."""
    account_totals = spend_by_account(clean)
    with_grand_total = account_totals.rollup("source_system").agg(
        (grouping("source_system") == 1).alias("is_total"), total("sum").alias("sum")
    )
    share = ratio(col("sum"), scalar_aggregate(account_totals, total("sum")))
    return with_grand_total.select(
        "is_total", "source_system", "sum", share.alias("share")
    )


def rank_top_services(
    clean: DataFrame, days: DateRange, count: int = TOP_SERVICES
) -> DataFrame:
    """Return the top `count` (service, account) pairs by spend in `days`, with their rank.

    A pair whose amounts are all null ranks first, so that the missing data is visible.
    """
    sort_key = struct(
        isnotnull("amount_sum"), -col("amount_sum"), *SERVICE_KEY, "amount_sum"
    )
    totals = (
        filter_date_range(clean, days)
        .groupBy(*SERVICE_KEY)
        .agg(total("amount").alias("amount_sum"))
    )
    top_services = totals.orderBy(desc_nulls_first("amount_sum"), *SERVICE_KEY).limit(
        count
    )
    ranked = top_services.agg(sort_array(collect_list(sort_key)).alias("pairs")).select(
        posexplode("pairs")
    )
    return ranked.select(
        (col("pos") + 1).alias("place"),
        "col.resource_group",
        "col.source_system",
        "col.amount_sum",
    )


def top_services_by_day(
    clean: DataFrame, days: DateRange, count: int = TOP_SERVICES
) -> DataFrame:
    """Build the third panel: the full daily history of the top (service, account) pairs in `days`, newest first.

    It shares the first panel's schema, so `region` holds the service name here.
    """
    top_services = rank_top_services(clean, days, count).select(*SERVICE_KEY)
    history = clean.join(broadcast(top_services), list(SERVICE_KEY), "semi")
    return spend_by_region_and_day(
        history.withColumn("region", col("resource_group"))
    ).orderBy(desc("time"))


def build_chart_series(panel: DataFrame) -> DataFrame:
    """Aggregate a time-series panel into one row per series, with a sorted array of (time, value) points.

    A series has at most one point per calendar day.
    """
    peak = F.min(when(isnotnull("value"), struct(-col("value"), "time", "value")))
    return panel.groupBy(*_SERIES_KEY).agg(
        sort_array(collect_list(struct("time", "value"))).alias("series"),
        total("value").alias("total"),
        peak["value"].alias("peak_value"),
        peak["time"].alias("peak_time"),
    )


def publish_series(clean: DataFrame, path: str) -> DataFrame:
    """Write the first panel as chart-ready series, and return a summary of each series."""
    first_point = element_at("series", 1)
    last_point = element_at("series", -1)
    return publish_table(
        build_chart_series(spend_by_region_and_day(clean)), path
    ).select(
        *_SERIES_KEY,
        size("series").cast("bigint").alias("points"),
        first_point["time"].alias("first_time"),
        last_point["time"].alias("last_time"),
        first_point["value"].alias("opening_value"),
        last_point["value"].alias("closing_value"),
        "total",
        "peak_value",
        "peak_time",
    )


def publish_top_series(clean: DataFrame, days: DateRange, path: str) -> DataFrame:
    """Overwrite `path` with the third panel's chart-ready series, and return their numbered points."""
    points = publish_table(
        build_chart_series(top_services_by_day(clean, days)), path
    ).select(*_SERIES_KEY, posexplode("series"))
    return points.select(
        *_SERIES_KEY, (col("pos") + 1).alias("point_no"), "col.time", "col.value"
    )


@dataclass(frozen=True)
class Panels:
    """The published panel tables."""

    regions: DataFrame
    accounts: DataFrame
    top_services: DataFrame

    def stacked(self) -> DataFrame:
        """Union all panels into one DataFrame, with a 1-based `panel` number."""
        panels = (self.regions, self.accounts, self.top_services)
        numbered = (
            df.withColumn("panel", lit(number))
            for number, df in enumerate(panels, start=1)
        )
        return union_all(numbered).select("panel", *_SERIES_KEY, "time", "value")


def refresh_dashboard(
    clean: DataFrame,
    output_dir: str,
    days: DateRange,
    row_limit: int | None = PANEL_ROWS,
) -> Panels:
    """Write one table per panel and the third panel's series under `output_dir`, overwriting the last refresh.

    Services are ranked by spend in `days`. `row_limit` caps the first two panels; `None` disables the limit.
    """

    def apply_row_limit(panel: DataFrame, *order_by: str) -> DataFrame:
        return panel if row_limit is None else panel.orderBy(*order_by).limit(row_limit)

    account_totals = spend_by_account(clean).withColumnRenamed("sum", "value")
    top_services = publish_table(
        top_services_by_day(clean, days), f"{output_dir}/top_services"
    )
    publish_table(build_chart_series(top_services), f"{output_dir}/top_series")
    return Panels(
        regions=publish_table(
            apply_row_limit(spend_by_region_and_day(clean), *_SERIES_KEY, "time"),
            f"{output_dir}/regions",
        ),
        accounts=publish_table(
            apply_row_limit(account_totals, "source_system"), f"{output_dir}/accounts"
        ),
        top_services=top_services,
    )
