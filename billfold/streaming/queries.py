"""Named queries that run the streaming jobs.

Each streams a table from `data_dir` until all available data is processed, then returns the output table
written to a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from billfold.domain import AWS, CLEAN_KEY, GCP
from billfold.functions.money import decimals_to_doubles
from billfold.operators.validation import InvalidInputError
from billfold.plans.dry_runs import create_scratch_landing, create_scratch_zones
from billfold.plans.loads import quarantine_invalid_files
from billfold.plans.maintenance import adopt_clean
from billfold.plans.verdicts import Verdicts
from billfold.session import create_scratch_dir
from billfold.sources.tables import (
    AWS_LINE_ITEMS,
    CLEAN_SPENDINGS,
    CONFORM_SPENDINGS,
    GCP_LINE_ITEMS,
)
from billfold.streaming import refresh, sessions, spend


def stream_aws_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed AWS response files and return the resulting clean table."""
    return decimals_to_doubles(
        _clean_after_stream(spark, data_dir, AWS).select(
            *CLEAN_KEY, "amount", "version_at"
        )
    )


def stream_gcp_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed GCP export files and return the resulting clean table."""
    return decimals_to_doubles(
        _clean_after_stream(spark, data_dir, GCP).select(
            *CLEAN_KEY, "amount", "line_count"
        )
    )


def stream_strict_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict-mode stream and return the clean table. If invalid files fail it, quarantine them and restart."""
    landing = create_scratch_landing(spark, data_dir)
    zones = create_scratch_zones(spark)
    checkpoint_dir = create_scratch_dir(spark, "stream")
    validation_cache = Verdicts.start(landing, zones)
    try:
        refresh.await_load(
            refresh.start_landing_stream(
                landing, zones, checkpoint_dir, strict=True, verdicts=validation_cache
            )
        )
    except InvalidInputError:
        quarantine_invalid_files(landing, zones, verdicts=validation_cache)
        refresh.await_load(
            refresh.start_landing_stream(
                landing, zones, checkpoint_dir, strict=True, verdicts=validation_cache
            )
        )
    return decimals_to_doubles(zones.clean.read().select(*CLEAN_KEY, "amount"))


def stream_clean_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of conform zone rows into the clean table and return the result."""
    zones = create_scratch_zones(spark)
    scratch_dir = create_scratch_dir(spark, "clean-stream")
    adopt_clean(CLEAN_SPENDINGS.read(spark, data_dir), zones)
    for query in refresh.start_conform_streams(
        CONFORM_SPENDINGS.stream(spark, data_dir), zones, scratch_dir
    ):
        query.awaitTermination()
    return decimals_to_doubles(
        zones.clean.read().select(*CLEAN_KEY, "amount", "version_at")
    )


def stream_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regional spend dashboard panel, updated as daily costs are restated."""
    scratch_dir = create_scratch_dir(spark, "panel-stream")
    refresh.follow_regional_spend(
        CONFORM_SPENDINGS.stream(spark, data_dir), scratch_dir
    ).awaitTermination()
    return decimals_to_doubles(refresh.regional_panel(spark, scratch_dir).current())


def stream_hourly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly GCP spend per account and service, including late-arriving corrections."""
    scratch_dir = create_scratch_dir(spark, "hourly-stream")
    spend.follow_hourly_spend(
        GCP_LINE_ITEMS.stream(spark, data_dir), scratch_dir
    ).awaitTermination()
    return decimals_to_doubles(spend.hourly_spend(spark, scratch_dir).current())


def stream_burn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each AWS account's spend over sliding 24-hour windows."""
    scratch_dir = create_scratch_dir(spark, "burn-stream")
    spend.follow_burn_rate(
        AWS_LINE_ITEMS.stream(spark, data_dir), scratch_dir
    ).awaitTermination()
    return decimals_to_doubles(spend.burn_rate(spark, scratch_dir).current())


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per service and day whose cumulative cost reached the red threshold."""
    scratch_dir = create_scratch_dir(spark, "alert-stream")
    spend.follow_threshold_alerts(
        AWS_LINE_ITEMS.stream(spark, data_dir), scratch_dir
    ).awaitTermination()
    return decimals_to_doubles(spend.alerts(spark, scratch_dir).current())


def stream_resource_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each AWS resource's sessions of continuous usage, with their cost."""
    scratch_dir = create_scratch_dir(spark, "session-stream")
    sessions.follow_resource_sessions(
        AWS_LINE_ITEMS.stream(spark, data_dir), scratch_dir
    ).awaitTermination()
    return decimals_to_doubles(sessions.resource_sessions(spark, scratch_dir).current())


def _clean_after_stream(spark: SparkSession, data_dir: str, provider: str) -> DataFrame:
    landing = create_scratch_landing(spark, data_dir, [provider])
    zones = create_scratch_zones(spark)
    refresh.start_landing_stream(
        landing, zones, create_scratch_dir(spark, "stream"), providers=[provider]
    ).awaitTermination()
    return zones.clean.read()
