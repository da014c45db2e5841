"""Per-series spend statistics: anomalies, baselines, change points and trends.

A series has at most one point per calendar day, so it stays small regardless of data volume, and Spark
distributes the series across tasks in one shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    get,
    isnotnull,
    lag,
    posexplode_outer,
    regr_slope,
    regr_sxy,
    regr_syy,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    when,
)

from billfold.domain import CLEAN_KEY, SERIES_KEY, SERVICE_KEY
from billfold.functions import exact_series
from billfold.functions.dates import calendar_day_window
from billfold.functions.money import SCALE, total

# Prevents floating-point error from flagging a value exactly at the threshold as an anomaly.
_FLOAT_TOLERANCE = 1e-14


def daily_service_spend(clean: DataFrame) -> DataFrame:
    """Sum `amount` per account, service and day. Days without an amount are omitted, not zero-filled."""
    non_null_costs = clean.where(isnotnull("amount"))
    return non_null_costs.groupBy(*SERVICE_KEY, "start_date").agg(
        total("amount").alias("amount")
    )


def anomalies(
    clean: DataFrame, days_back: int = 28, min_history: int = 14, deviations: float = 3
) -> DataFrame:
    """Return daily costs more than `deviations` standard deviations from their series' trailing mean."""
    day_window = calendar_day_window("start_date", *SERIES_KEY)
    trailing_window = day_window.rangeBetween(-days_back, -1)
    daily_costs = clean.where(isnotnull("amount")).withColumn(
        "value", col("amount").cast("double")
    )
    daily_stats = daily_costs.withColumns(
        {
            "history_days": count("*").over(trailing_window).cast("int"),
            "mean": avg("value").over(trailing_window),
            "spread": stddev_samp("value").over(trailing_window),
            "latest": lag("amount").over(day_window),
        }
    )
    # Compare against a constant history in exact decimals, so that even the smallest change is detected.
    is_constant = col("spread") == 0
    mean = col("mean")
    stddev = col("spread")
    delta = when(is_constant, col("amount") - col("latest")).otherwise(
        col("value") - mean
    )
    threshold = when(is_constant, 0).otherwise(
        stddev * deviations + (F.abs(mean) + stddev) * _FLOAT_TOLERANCE
    )
    return daily_stats.where(
        (col("history_days") >= min_history) & (F.abs(delta) > threshold)
    ).select(
        *CLEAN_KEY,
        "amount",
        "history_days",
        when(is_constant, col("latest")).otherwise(mean).alias("baseline"),
        "spread",
        when(delta > 0, "up").otherwise("down").alias("direction"),
    )


def clipped_baselines(clean: DataFrame, deviations: int = 3) -> DataFrame:
    """Compute each series' baseline daily cost by iterative sigma clipping until no outliers remain."""
    non_null_costs = clean.where(isnotnull("amount"))
    series = non_null_costs.groupBy(*SERIES_KEY).agg(
        collect_list("amount").alias("amounts")
    )
    fitted = series.withColumn(
        "fit", exact_series.clip_outliers(col("amounts"), deviations)
    )
    amount_columns = (
        (col("fit")[name] / 10**SCALE).alias(name)
        for name in ("baseline", "spread", "removed_amount")
    )
    return fitted.select(
        *SERIES_KEY, "fit.rounds", "fit.kept_days", "fit.removed_days", *amount_columns
    )


def level_segments(
    clean: DataFrame, min_points: int = 7, min_gain_percent: int = 10
) -> DataFrame:
    """Split each service's daily spend into segments with a stable mean using binary segmentation.

    A split must leave at least `min_points` on each side and remove more than `min_gain_percent` of the initial error.
    """
    points = sort_array(collect_list(struct("start_date", "amount")))
    series = (
        daily_service_spend(clean).groupBy(*SERVICE_KEY).agg(points.alias("series"))
    )
    segmentation = exact_series.segment_series(
        col("series.amount"), min_points, min_gain_percent
    )
    segments = series.select(
        *SERVICE_KEY,
        col("series.start_date").alias("days"),
        segmentation.alias("segments"),
    )
    start = col("segment.start")
    stop = col("segment.stop")
    return segments.select(
        "*", posexplode_outer("segments").alias("position", "segment")
    ).select(
        *SERVICE_KEY,
        (col("position") + 1).alias("segment_no"),
        get("days", start).alias("first_day"),
        get("days", stop - 1).alias("last_day"),
        (stop - start).alias("points"),
        (col("segment.mean") / 10**SCALE).alias("mean_amount"),
    )


def linear_trends(clean: DataFrame, min_points: int = 14) -> DataFrame:
    """Fit a least-squares regression of each service's daily spend on the calendar day."""
    day = unix_date("start_date")
    amount = col("amount").cast("double")
    has_variance = F.min("amount") != F.max("amount")
    slope = when(has_variance, regr_slope(amount, day)).otherwise(0.0)
    mean = total("amount").cast("double") / count("*")
    r_squared = try_divide(slope * regr_sxy(amount, day), regr_syy(amount, day))
    trends = (
        daily_service_spend(clean)
        .groupBy(*SERVICE_KEY)
        .agg(
            count("*").cast("int").alias("points"),
            F.max("start_date").alias("last_day"),
            slope.alias("slope"),
            mean.alias("mean_amount"),
            (mean + slope * (F.max(day) - avg(day))).alias("fitted_last"),
            when(has_variance, r_squared).alias("r_squared"),
        )
    )
    return trends.where(col("points") >= min_points)
