"""Forecast daily spend per account and service.

A forecast is the service's recent level times its weekday seasonal factor. Both are medians, so they are robust
to spikes and refunds but adapt to a level shift within days. The factors use the full history, weighted by
recency. The prediction interval is calibrated with a backtest: the same model is fitted one horizon earlier, and
its out-of-sample errors, pooled across services, set the multiplier applied to each service's typical error.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    lit,
    map_from_entries,
    median,
    nullifzero,
    percentile,
    row_number,
    sequence,
    struct,
    transform,
    try_divide,
    try_element_at,
    weekday,
    when,
)

from billfold.domain import SERVICE_KEY
from billfold.functions.dates import DateRange
from billfold.functions.money import total
from billfold.functions.statistics import grid_quantiles
from billfold.models.series import daily_service_spend
from billfold.session import materialize
from billfold.sources.storage import publish_table
from billfold.sources.zones import filter_date_range

HORIZON_DAYS = 14
COVERAGE = 0.8

# Half-life of the exponential decay weights. Weights are integers with a minimum of 1.
_HALF_LIFE_DAYS = 28
_FULL_WEIGHT = 1_024
_RECENT_DAYS = 28
_MIN_RECENT_POINTS = 14
_LEVEL_POINTS = 9
# 80% of normally distributed errors lie within this many median absolute errors. Used when there is no backtest.
_DEFAULT_WIDTH = 1.9
# Keeps the prediction interval of a constant series wider than floating-point noise.
_MIN_RELATIVE_ERROR = 1e-9


def forecast_spend(
    clean: DataFrame, as_of: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast the `horizon` days after `as_of` with a prediction interval, using only data up to that date.

    A service needs at least 14 data points in the last 28 days. `baseline` is their mean, used as a naive benchmark.
    """
    backtest_origin = as_of - timedelta(horizon)
    daily_spend = materialize(
        daily_service_spend(clean.where(col("start_date") <= lit(as_of)))
    )

    backtest = _with_actuals(
        _point_forecasts(daily_spend, backtest_origin, horizon), daily_spend
    )
    scaled_error = F.abs(col("actual") - col("forecast")) / col("usual_error")
    multiplier = backtest.agg(
        grid_quantiles(scaled_error, COVERAGE, step=0.01)
    ).first()[0]
    margin = col("usual_error") * (
        _DEFAULT_WIDTH if multiplier is None else max(multiplier, 0.5)
    )
    return _point_forecasts(daily_spend, as_of, horizon).select(
        *SERVICE_KEY,
        "forecast_day",
        "baseline",
        "forecast",
        (col("forecast") - margin).alias("low"),
        (col("forecast") + margin).alias("high"),
    )


def forecast_errors(forecasts: DataFrame, clean: DataFrame) -> DataFrame:
    """Return total absolute forecast and baseline errors and interval coverage for each forecast day with actuals."""
    actual = col("actual")
    return (
        _with_actuals(forecasts, daily_service_spend(clean))
        .groupBy("forecast_day")
        .agg(
            count("*").alias("points"),
            F.sum(F.abs(actual - col("forecast"))).alias("forecast_error"),
            F.sum(F.abs(actual - col("baseline"))).alias("baseline_error"),
            avg(actual.between(col("low"), col("high")).cast("int")).alias("coverage"),
        )
    )


def publish_forecast(clean: DataFrame, as_of: date, output_dir: str) -> DataFrame:
    """Write `forecast` and its `errors` against clean-zone actuals after `as_of`, and return the forecast."""
    forecasts = publish_table(forecast_spend(clean, as_of), f"{output_dir}/forecast")
    holdout = filter_date_range(
        clean, DateRange(as_of + timedelta(1), as_of + timedelta(HORIZON_DAYS))
    )
    publish_table(forecast_errors(forecasts, holdout), f"{output_dir}/errors")
    return forecasts


def _point_forecasts(daily_spend: DataFrame, origin: date, horizon: int) -> DataFrame:
    day = explode(
        transform(
            sequence(lit(1), lit(horizon)), lambda step: date_add(lit(origin), step)
        )
    )
    factor = try_element_at("factors", weekday("forecast_day"))
    forecast = col("level") * coalesce(factor, lit(1.0))
    min_error = (F.abs(forecast) + 1) * _MIN_RELATIVE_ERROR
    typical_error = greatest(col("relative_error") * F.abs(forecast), min_error)
    fitted = _fit_seasonal_model(daily_spend, origin).withColumn("forecast_day", day)
    return fitted.withColumns({"forecast": forecast, "usual_error": typical_error})


def _fit_seasonal_model(daily_spend: DataFrame, origin: date) -> DataFrame:
    """Fit each service's weekday factors, level and median relative error as of `origin`, in a single shuffle."""
    amount = col("amount").cast("double")
    age_days = datediff(lit(origin), "start_date")
    history = daily_spend.where(col("start_date") <= lit(origin))
    weight = floor(_FULL_WEIGHT * F.pow(0.5, age_days / _HALF_LIFE_DAYS)) + 1
    with_calendar = history.repartition(*SERVICE_KEY).withColumns(
        {"week": floor(age_days / 7), "weekday": weekday("start_date")}
    )
    week_window = Window.partitionBy(*SERVICE_KEY, "week")
    week_level = coalesce(
        nullifzero(median(amount).over(week_window)), F.max(amount).over(week_window)
    )
    normalised = with_calendar.withColumn("relative", try_divide(amount, week_level))
    weekday_window = Window.partitionBy(*SERVICE_KEY, "weekday")
    with_factors = normalised.withColumns(
        {
            "factor": coalesce(
                percentile("relative", 0.5, weight).over(weekday_window), lit(1.0)
            ),
            "newness": row_number().over(
                Window.partitionBy(*SERVICE_KEY).orderBy(desc("start_date"))
            ),
        }
    )

    def when_recent(column: Column) -> Column:
        return when(age_days < _RECENT_DAYS, column)

    recent_count = count(when_recent(amount))
    latest_level = when(col("newness") <= _LEVEL_POINTS, try_divide(amount, "factor"))
    fitted = with_factors.groupBy(*SERVICE_KEY).agg(
        recent_count.alias("recent_points"),
        try_divide(
            total(when_recent(col("amount"))).cast("double"), recent_count
        ).alias("baseline"),
        coalesce(median(latest_level), lit(0.0)).alias("level"),
        map_from_entries(collect_set(struct("weekday", "factor"))).alias("factors"),
        percentile(F.abs(try_divide("relative", "factor") - 1), 0.5, weight).alias(
            "relative_error"
        ),
    )
    return fitted.where(col("recent_points") >= _MIN_RECENT_POINTS)


def _with_actuals(forecasts: DataFrame, daily_spend: DataFrame) -> DataFrame:
    actuals = daily_spend.select(
        *SERVICE_KEY,
        col("start_date").alias("forecast_day"),
        col("amount").cast("double").alias("actual"),
    )
    return forecasts.join(actuals, [*SERVICE_KEY, "forecast_day"])
