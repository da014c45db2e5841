"""Named checks and audits. Each reads its input tables from `data_dir` and writes only to a scratch directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from billfold import defaults
from billfold.functions.money import decimals_to_doubles
from billfold.operators import aws, gcp
from billfold.quality import feeds, landed, restatements, stored
from billfold.session import create_scratch_dir
from billfold.sources.landing import LandingTables, read_deliveries
from billfold.sources.storage import publish_table
from billfold.sources.tables import (
    AWS_COST_REPORTS,
    AWS_LINE_ITEMS,
    CLEAN_SPENDINGS,
    CONFORM_SPENDINGS,
    GCP_EXPORT_LINES,
)


def invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid landed records to a quarantine table and return them with their rejection reasons."""
    rejects = landed.find_rejected_records(
        read_deliveries(LandingTables(spark, data_dir))
    )
    quarantine = publish_table(rejects, create_scratch_dir(spark, "quarantine"))
    return quarantine.select(
        "provider", "record_id", "reason", "source_system", "rejects"
    )


def strict_delivery_gate(
    spark: SparkSession, data_dir: str, fail: bool = False
) -> DataFrame:
    """Return each delivery's validation result. A single invalid value rejects the whole delivery."""
    deliveries = read_deliveries(LandingTables(spark, data_dir))
    return landed.validate_deliveries(
        deliveries, create_scratch_dir(spark, "gate"), fail=fail
    ).drop("reasons")


def width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed values that exceed the declared column widths."""
    return landed.find_width_violations(read_deliveries(LandingTables(spark, data_dir)))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in GCP export lines to detect schema drift."""
    return landed.profile_fields(GCP_EXPORT_LINES.read(spark, data_dir))


def delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness, timeliness and ordering of each account's daily feed."""
    return feeds.compute_feed_health(read_deliveries(LandingTables(spark, data_dir)))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries that duplicate an earlier one and could therefore overwrite newer data."""
    return feeds.find_duplicate_deliveries(
        read_deliveries(LandingTables(spark, data_dir))
    )


def gcp_spend_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the GCP spend that pick-one mode drops at each stage."""
    lines = gcp.filter_valid_lines(GCP_EXPORT_LINES.read(spark, data_dir))
    return decimals_to_doubles(restatements.compute_gcp_spend_loss(lines))


def aws_unfetched_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the AWS spend missed by month-to-date fetches, by cause."""
    return decimals_to_doubles(
        restatements.aws_unfetched_spend(AWS_LINE_ITEMS.read(spark, data_dir))
    )


def aws_restatement_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much AWS daily amounts are restated, by age."""
    groups = aws.parse_valid_groups(AWS_COST_REPORTS.read(spark, data_dir))
    return decimals_to_doubles(restatements.compute_drift_by_age(groups))


def aws_stale_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily costs that newer AWS deliveries no longer report."""
    groups = aws.parse_valid_groups(AWS_COST_REPORTS.read(spark, data_dir))
    return decimals_to_doubles(restatements.find_stale_keys(groups))


def spend_as_known_at(
    spark: SparkSession, data_dir: str, cutoff: datetime = defaults.CLOSED_AT
) -> DataFrame:
    """Compare monthly spend as of the period close (`cutoff`) with its current value."""
    return decimals_to_doubles(
        restatements.compare_spend_as_of(
            CONFORM_SPENDINGS.read(spark, data_dir), cutoff
        )
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null, ambiguous or duplicate conform keys."""
    return stored.find_key_violations(CONFORM_SPENDINGS.read(spark, data_dir))


def clean_conform_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily costs that differ between the clean table and the latest conform version."""
    conform = CONFORM_SPENDINGS.read(spark, data_dir)
    clean = CLEAN_SPENDINGS.read(spark, data_dir)
    return decimals_to_doubles(stored.reconcile(conform, clean))


def missing_spend_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which an account has no clean rows."""
    return stored.missing_days(CLEAN_SPENDINGS.read(spark, data_dir))
