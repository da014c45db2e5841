"""Named statistics and model queries. Each reads its tables from `data_dir`; models are saved to a scratch directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from billfold.defaults import FORECAST_FROM, TRAINING_CUTOFF
from billfold.functions.money import decimals_to_doubles
from billfold.models import (
    forecast,
    outliers,
    profiles,
    root_causes,
    series,
    settlement,
    teams,
)
from billfold.session import create_scratch_dir
from billfold.sources.tables import (
    AWS_LINE_ITEMS,
    CLEAN_SPENDINGS,
    CONFORM_SPENDINGS,
    GCP_LINE_ITEMS,
)


def spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily costs that are anomalous relative to the trailing four weeks of their series."""
    return decimals_to_doubles(series.anomalies(CLEAN_SPENDINGS.read(spark, data_dir)))


def spend_baseline_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' baseline daily cost, excluding spikes and refunds."""
    return series.clipped_baselines(CLEAN_SPENDINGS.read(spark, data_dir))


def spend_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each service's daily spend into stable periods between change points."""
    return series.level_segments(CLEAN_SPENDINGS.read(spark, data_dir))


def spend_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each service's daily spend."""
    return series.linear_trends(CLEAN_SPENDINGS.read(spark, data_dir))


def spend_forecast(
    spark: SparkSession, data_dir: str, as_of: date = FORECAST_FROM
) -> DataFrame:
    """Forecast the next two weeks of daily spend per account and service, with prediction intervals."""
    return forecast.publish_forecast(
        CLEAN_SPENDINGS.read(spark, data_dir),
        as_of,
        create_scratch_dir(spark, "forecast"),
    )


def spend_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spend series by weekly seasonality."""
    return profiles.cluster_profiles(
        CLEAN_SPENDINGS.read(spark, data_dir), create_scratch_dir(spark, "clusters")
    )


def final_amount_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the final settled amount of each newly reported daily cost."""
    conform = CONFORM_SPENDINGS.read(spark, data_dir)
    return decimals_to_doubles(
        settlement.publish_settlement(
            conform, cutoff, create_scratch_dir(spark, "settlement")
        )
    )


def team_label_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the owning team for each project and SKU pair."""
    return teams.publish_teams(
        GCP_LINE_ITEMS.read(spark, data_dir), cutoff, create_scratch_dir(spark, "teams")
    )


def line_item_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier score for each AWS line item to flag possible billing errors."""
    items = AWS_LINE_ITEMS.read(spark, data_dir)
    return decimals_to_doubles(
        outliers.publish_scores(items, create_scratch_dir(spark, "outliers"))
    )


def spend_spike_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest set of slices that explains each spike in a GCP account's daily spend."""
    return root_causes.explain_spikes(GCP_LINE_ITEMS.read(spark, data_dir))
