"""Named spend reports. Each reads its tables from `data_dir` and writes any output to a scratch directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from billfold.defaults import AS_OF, CHART_FROM, CHART_TO
from billfold.domain import PANEL_ROWS
from billfold.functions.dates import DateRange
from billfold.functions.money import decimals_to_doubles
from billfold.reports import (
    allocation,
    comparable,
    dashboard,
    estimates,
    extracts,
    invoices,
    trends,
)
from billfold.session import create_scratch_dir
from billfold.sources.storage import publish_table
from billfold.sources.tables import AWS_LINE_ITEMS, CLEAN_SPENDINGS, GCP_LINE_ITEMS


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    row_limit: int | None = PANEL_ROWS,
    days: DateRange | None = None,
) -> DataFrame:
    """Publish and return the three dashboard panels, ranking services over `days` (default: the last 30 days)."""
    clean = CLEAN_SPENDINGS.read(spark, data_dir)
    output_dir = create_scratch_dir(spark, "dashboard")
    panels = dashboard.refresh_dashboard(
        clean, output_dir, days or DateRange.trailing(as_of), row_limit
    )
    return decimals_to_doubles(panels.stacked())


def dashboard_range_series(
    spark: SparkSession,
    data_dir: str,
    start: datetime = CHART_FROM,
    end: datetime = CHART_TO,
) -> DataFrame:
    """Publish chart series for the top five services by spend from `start` to `end`, and return their points."""
    clean = CLEAN_SPENDINGS.read(spark, data_dir)
    days = DateRange.spanning(start, end)
    return decimals_to_doubles(
        dashboard.publish_top_series(
            clean, days, create_scratch_dir(spark, "top-series")
        )
    )


def spend_by_region_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily spend per account and region."""
    return decimals_to_doubles(
        dashboard.spend_by_region_and_day(CLEAN_SPENDINGS.read(spark, data_dir))
    )


def spend_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time spend per account."""
    return decimals_to_doubles(
        dashboard.spend_by_account(CLEAN_SPENDINGS.read(spark, data_dir))
    )


def spend_by_source_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time spend per account, with the grand total and each account's share."""
    return decimals_to_doubles(
        dashboard.spend_by_account_with_total(CLEAN_SPENDINGS.read(spark, data_dir))
    )


def top_services(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: DateRange | None = None,
) -> DataFrame:
    """Return the top five (service, account) pairs by spend in `days` (default: the last 30 days)."""
    clean = CLEAN_SPENDINGS.read(spark, data_dir)
    return decimals_to_doubles(
        dashboard.rank_top_services(clean, days or DateRange.trailing(as_of))
    )


def top_services_daily(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: DateRange | None = None,
) -> DataFrame:
    """Return the full daily history of the top five services by spend in `days` (default: the last 30 days)."""
    clean = CLEAN_SPENDINGS.read(spark, data_dir)
    return decimals_to_doubles(
        dashboard.top_services_by_day(clean, days or DateRange.trailing(as_of))
    )


def spend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one chart series per account and region, and return a summary of each."""
    clean = CLEAN_SPENDINGS.read(spark, data_dir)
    return decimals_to_doubles(
        dashboard.publish_series(clean, create_scratch_dir(spark, "series"))
    )


def account_spend_extract(
    spark: SparkSession,
    data_dir: str,
    account: str = "gcloud",
    as_of: date = AS_OF,
    days: DateRange | None = None,
) -> DataFrame:
    """Write and return one account's daily costs in `days` (default: the last 30 days)."""
    clean = CLEAN_SPENDINGS.read(spark, data_dir)
    path = create_scratch_dir(spark, "extract")
    return decimals_to_doubles(
        extracts.write_account_extract(
            clean, account, days or DateRange.trailing(as_of), path
        )
    )


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return spend for every combination of account, service, region and month."""
    cube = extracts.drill_down_cube(CLEAN_SPENDINGS.read(spark, data_dir))
    return decimals_to_doubles(publish_table(cube, create_scratch_dir(spark, "cube")))


def monthly_spend_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend per account and service, with the month-over-month change."""
    return decimals_to_doubles(
        trends.monthly_change(CLEAN_SPENDINGS.read(spark, data_dir))
    )


def running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-to-date and rolling 7-day and 31-day spend per account, service and day."""
    return decimals_to_doubles(
        trends.running_totals(CLEAN_SPENDINGS.read(spark, data_dir))
    )


def month_end_projection(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Project each account's bill for the current month from its run rate."""
    return decimals_to_doubles(
        trends.project_month_end(CLEAN_SPENDINGS.read(spark, data_dir), as_of)
    )


def top_services_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's top five services by monthly spend, with the rest aggregated into one row."""
    return decimals_to_doubles(
        trends.top_services_by_month(CLEAN_SPENDINGS.read(spark, data_dir))
    )


def top_cost_movers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each account's five series whose spend changed most between the last 30 days and the prior period."""
    return decimals_to_doubles(
        trends.find_top_cost_movers(
            CLEAN_SPENDINGS.read(spark, data_dir), DateRange.trailing(as_of)
        )
    )


def service_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events where an account started, stopped or resumed paying for a service in a region."""
    return decimals_to_doubles(
        trends.lifecycle_events(CLEAN_SPENDINGS.read(spark, data_dir))
    )


def spend_threshold_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of consecutive days on which an account's regional spend breached the red threshold."""
    return decimals_to_doubles(
        trends.threshold_streaks(CLEAN_SPENDINGS.read(spark, data_dir))
    )


def gcp_invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GCP invoice totals, gross and net of credits."""
    return decimals_to_doubles(
        invoices.invoice_totals(GCP_LINE_ITEMS.read(spark, data_dir))
    )


def gcp_credit_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credit totals and cost coverage per GCP service and credit type."""
    return decimals_to_doubles(
        invoices.credit_breakdown(GCP_LINE_ITEMS.read(spark, data_dir))
    )


def gcp_price_volume_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each SKU's month-over-month cost change into price and volume effects."""
    return decimals_to_doubles(
        invoices.price_volume_variance(GCP_LINE_ITEMS.read(spark, data_dir))
    )


def gcp_label_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly GCP spend by team label."""
    return decimals_to_doubles(
        allocation.allocate_by_team(GCP_LINE_ITEMS.read(spark, data_dir))
    )


def gcp_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up GCP spend by project, folder and organization."""
    return decimals_to_doubles(
        allocation.roll_up_by_hierarchy(GCP_LINE_ITEMS.read(spark, data_dir))
    )


def gcp_shared_cost_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate shared costs (support, tax and other charges without a project) to projects."""
    return decimals_to_doubles(
        allocation.allocate_shared_costs(GCP_LINE_ITEMS.read(spark, data_dir))
    )


def linked_billing_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group GCP accounts that are linked by projects moving between them."""
    return allocation.group_linked_accounts(GCP_LINE_ITEMS.read(spark, data_dir))


def multi_cloud_spend_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily spend for all accounts in US dollars."""
    aws_items = AWS_LINE_ITEMS.read(spark, data_dir)
    ledger = GCP_LINE_ITEMS.read(spark, data_dir)
    return decimals_to_doubles(comparable.daily_spend_in_usd(aws_items, ledger))


def aws_amortized_daily_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily AWS cost with monthly fees and other multi-day charges amortized over their usage period."""
    return decimals_to_doubles(
        comparable.amortize_daily_costs(AWS_LINE_ITEMS.read(spark, data_dir))
    )


def approx_active_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each AWS account's distinct resource count per day and trailing window from stored daily sketches."""
    sketches = estimates.build_resource_sketches(AWS_LINE_ITEMS.read(spark, data_dir))
    return estimates.estimate_rolling_active_resources(
        publish_table(sketches, create_scratch_dir(spark, "sketches"))
    )


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily cost quantiles per service and month, across all accounts."""
    return estimates.estimate_cost_quantiles(CLEAN_SPENDINGS.read(spark, data_dir))


def approx_export_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag between usage and export for each GCP service."""
    return estimates.estimate_export_lag(GCP_LINE_ITEMS.read(spark, data_dir))


def approx_costliest_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resources that each account for at least 0.1% of AWS spend."""
    return decimals_to_doubles(
        estimates.find_costliest_resources(AWS_LINE_ITEMS.read(spark, data_dir))
    )


def cost_weighted_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic audit sample of AWS line items that includes all large charges."""
    return decimals_to_doubles(
        estimates.draw_audit_sample(AWS_LINE_ITEMS.read(spark, data_dir))
    )
