"""Named queries that expose individual load stages. Each reads its tables from `data_dir`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from billfold import defaults
from billfold.functions.dates import DateRange
from billfold.functions.money import decimals_to_doubles
from billfold.operators import aws, gcp, line_items, versions
from billfold.session import create_scratch_dir
from billfold.sources.storage import publish_table
from billfold.sources.tables import (
    AWS_COST_REPORTS,
    AWS_LINE_ITEMS,
    CONFORM_SPENDINGS,
    GCP_EXPORT_LINES,
    GCP_LINE_ITEMS,
)


def aws_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten AWS cost responses into typed rows, one per day, service and region."""
    return decimals_to_doubles(
        aws.parse_valid_groups(AWS_COST_REPORTS.read(spark, data_dir).drop("run_date"))
    )


def gcp_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten GCP export lines into typed rows with the fields used by the loads."""
    return decimals_to_doubles(
        gcp.filter_valid_lines(GCP_EXPORT_LINES.read(spark, data_dir).drop("file_name"))
    )


def gcp_latest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line that pick-one mode keeps per hour, service and project, with the candidate count."""
    lines = gcp.filter_valid_lines(GCP_EXPORT_LINES.read(spark, data_dir))
    return decimals_to_doubles(
        gcp.deduplicate_lines_with_stats(lines).drop("newest_cost")
    )


def gcp_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the hourly GCP ledger into daily costs per service, project and region."""
    return decimals_to_doubles(
        line_items.gcp_daily_costs(GCP_LINE_ITEMS.read(spark, data_dir))
    )


def month_to_date_costs(
    spark: SparkSession,
    data_dir: str,
    run_date: date = defaults.AS_OF,
    days: DateRange | None = None,
) -> DataFrame:
    """Return daily AWS costs by service and region for `days`, defaulting to the month before `run_date`."""
    items = AWS_LINE_ITEMS.read(spark, data_dir)
    return decimals_to_doubles(
        line_items.aws_daily_costs(items, days or DateRange.month_before_run(run_date))
    )


def multi_source_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write AWS and GCP line items to a single daily cost table and return it."""
    costs = line_items.all_daily_costs(
        AWS_LINE_ITEMS.read(spark, data_dir), GCP_LINE_ITEMS.read(spark, data_dir)
    )
    return decimals_to_doubles(
        publish_table(costs, create_scratch_dir(spark, "daily-costs"))
    )


def latest_daily_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each daily cost in the conform zone."""
    return decimals_to_doubles(
        versions.get_latest_costs(CONFORM_SPENDINGS.read(spark, data_dir))
    )


def cost_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the conform zone's version history, with the validity period of each amount."""
    history = versions.build_version_history(CONFORM_SPENDINGS.read(spark, data_dir))
    return decimals_to_doubles(
        publish_table(history, create_scratch_dir(spark, "history"))
    )
