"""Event volume forecasting with a per-event trend and weekday seasonality.

A series' expected count is a linear trend multiplied by a weekday factor. All series are fitted
together, using window functions over their daily counts. Medians and outlier down-weighting keep
an outage or a campaign day in the training period from distorting the forecast.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventwarden.functions.events import event_date, event_date_between, upper_platform
from eventwarden.vocabulary import MOBILE_PLATFORMS

SERIES_KEYS = ("platform", "event_name")

# Event count on a weekday at which a series' own factor and the app-wide factor have equal weight.
WEEKDAY_PRIOR_WEIGHT = 2000
MIN_WEEKDAY_FACTOR = 0.05

# Half-life of the exponential decay applied to the weights of older training days.
HALF_LIFE_DAYS = 10

# Days more than this many standard deviations from the fit are down-weighted in the next fit.
OUTLIER_DEVIATIONS = 2
REFITS = 2

# For normal noise: the ratio of standard deviation to MAD, and the z-score of a 95% interval.
MAD_SCALE_FACTOR = 1.4826
Z_95 = 1.96

# Critical value when the standard deviation is itself estimated from a median over a few weeks.
T_95 = 2.2


def _calendar_counts(
    events: DataFrame,
    first: date,
    last_training: date,
    last: date,
    min_active_days: int,
) -> DataFrame:
    """Return zero-filled daily counts for each series with enough active training days."""
    in_training = F.col("event_date") <= last_training
    counts = F.map_from_entries(F.collect_list(F.struct("event_date", "count")))
    return (
        events.filter(event_date_between(first, last) & F.col("event_name").isNotNull())
        .groupBy(upper_platform(), "event_name", event_date())
        .count()
        .filter(F.col("platform").isin(*MOBILE_PLATFORMS))
        .groupBy(*SERIES_KEYS)
        .agg(counts.alias("counts"), F.count_if(in_training).alias("active_days"))
        .filter(F.col("active_days") >= min_active_days)
        .withColumn("event_date", F.explode(F.sequence(F.lit(first), F.lit(last))))
        .withColumn(
            "actual_count",
            F.coalesce(F.try_element_at("counts", "event_date"), F.lit(0)),
        )
        .select(
            *SERIES_KEYS,
            "event_date",
            "actual_count",
            F.when(in_training, F.col("actual_count")).alias("observed"),
            F.datediff("event_date", F.lit(last_training)).alias("day"),
            F.weekday("event_date").alias("weekday"),
        )
    )


def _with_weekday_factor(daily: DataFrame) -> DataFrame:
    """Add ``factor``, the weekday's seasonal index, shrunk towards the index pooled over all series.

    ``factor_variance`` is the variance of that estimate, as a fraction of a single day's variance.
    """
    week_window = Window.partitionBy(*SERIES_KEYS).orderBy("day").rowsBetween(-3, 3)
    is_full_week = F.count("observed").over(week_window) == 7
    daily = daily.withColumn(
        "week_total", F.when(is_full_week, F.sum("observed").over(week_window))
    )
    pooled_factors = (
        daily.groupBy("weekday", "day")
        .agg(F.try_divide(7 * F.sum("observed"), F.sum("week_total")).alias("share"))
        .groupBy("weekday")
        .agg(F.coalesce(F.median("share"), F.lit(1)).alias("shared_factor"))
    )
    weekday_window = Window.partitionBy(*SERIES_KEYS, "weekday")
    series_factor = F.median(
        F.try_divide(7 * F.col("observed"), F.col("week_total"))
    ).over(weekday_window)
    sample_size = F.sum("week_total").over(weekday_window) / 7
    series_weight = sample_size / (sample_size + WEEKDAY_PRIOR_WEIGHT)
    adjustment = F.coalesce(
        (series_factor - F.col("shared_factor")) * series_weight, F.lit(0)
    )
    return daily.join(pooled_factors, "weekday", "left").withColumns(
        {
            "factor": F.greatest(
                F.col("shared_factor") + adjustment, F.lit(MIN_WEEKDAY_FACTOR)
            ),
            "factor_variance": series_weight**2
            / F.count("week_total").over(weekday_window),
        }
    )


def _series_sum(value: Column) -> Column:
    # An ordered frame fixes the summation order, so floating-point results are deterministic.
    ordered_window = Window.partitionBy(*SERIES_KEYS).orderBy("day")
    return F.sum(value).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def _fit_trend(daily: DataFrame) -> DataFrame:
    """Fit each series' trend by weighted least squares and update the outlier weights in ``trust``.

    ``noise`` is the residual standard deviation relative to Poisson noise. It is estimated from
    differences between residuals one week apart, which a fitted weekday factor cannot absorb.
    ``line_variance`` is the variance of the trend, which grows with distance from the training days.
    """
    day = F.col("day")
    weight = F.col("weight")
    level = F.col("observed") / F.col("factor")
    recency = F.when(day <= 0, F.pow(2, day / HALF_LIFE_DAYS))

    def weighted_mean(value: Column) -> Column:
        return _series_sum(weight * value) / _series_sum(weight)

    fitted = daily.withColumn(
        "weight", recency * F.col("factor") * F.col("trust")
    ).withColumns(
        {
            "offset": day - weighted_mean(day),
            "spread": weighted_mean(day * day)
            - weighted_mean(day) * weighted_mean(day),
            "covariance": weighted_mean(day * level)
            - weighted_mean(day) * weighted_mean(level),
            "mean_level": weighted_mean(level),
            "concentration": weighted_mean(weight) / _series_sum(weight),
        }
    )
    offset = F.col("offset")
    day_variance = F.col("spread")
    expected = F.col("expected_count")
    trend = F.col("mean_level") + offset * F.col("covariance") / day_variance
    residual = F.col("miss")
    series_window = Window.partitionBy(*SERIES_KEYS)
    residual_diff = F.abs(
        residual - F.lag(residual, 7).over(series_window.orderBy("day"))
    ) / math.sqrt(2)
    outlier_threshold = OUTLIER_DEVIATIONS * F.greatest("noise", F.lit(1))
    return (
        fitted.withColumn(
            "expected_count", F.greatest(trend * F.col("factor"), F.lit(0))
        )
        .withColumn(
            "line_variance",
            F.col("concentration") * (1 + offset * offset / day_variance),
        )
        .withColumn(
            "miss",
            (F.col("observed") - expected) / F.sqrt(F.greatest(expected, F.lit(1))),
        )
        .withColumn("scatter", residual_diff)
        .withColumn("noise", MAD_SCALE_FACTOR * F.median("scatter").over(series_window))
        .withColumn(
            "trust", F.greatest(F.abs(residual) / outlier_threshold, F.lit(1)) ** -2
        )
    )


def _with_prediction_interval(daily: DataFrame) -> DataFrame:
    """Add the lower and upper bounds of the 95% prediction interval.

    After a square-root transform, a Poisson count has a standard deviation of about 0.5 regardless
    of its mean. Any overdispersion is assumed to be proportional, so it grows with the series.
    """
    expected = F.col("expected_count")
    training_median = F.median("observed").over(Window.partitionBy(*SERIES_KEYS))
    growth = expected / F.greatest(training_median, F.lit(1))
    overdispersion = F.greatest((T_95 * F.col("noise")) ** 2 - Z_95**2, F.lit(0))
    variance_multiplier = 1 + F.col("line_variance") + F.col("factor_variance")
    margin = F.sqrt((Z_95**2 + overdispersion * growth) * variance_multiplier) / 2
    return daily.withColumns(
        {
            "lower_count": F.greatest(F.sqrt(expected) - margin, F.lit(0)) ** 2,
            "upper_count": (F.sqrt(expected) + margin) ** 2,
        }
    )


def volume_forecast(
    events: DataFrame,
    forecast_start: date,
    *,
    horizon_days: int = 7,
    training_days: int = 36,
    min_active_days: int = 28,
) -> DataFrame:
    """Forecast daily counts per event and platform, flagging days outside the 95% interval.

    The model is trained only on the ``training_days`` before ``forecast_start``.
    """
    if training_days < 14:
        raise ValueError(
            "A trend and a weekday pattern need at least two weeks of training."
        )
    daily = _calendar_counts(
        events,
        first=forecast_start - timedelta(days=training_days),
        last_training=forecast_start - timedelta(days=1),
        last=forecast_start + timedelta(days=horizon_days - 1),
        min_active_days=min_active_days,
    )
    daily = _with_weekday_factor(daily).withColumn("trust", F.lit(1.0))
    for _ in range(1 + REFITS):
        daily = _fit_trend(daily)
    in_range = F.col("actual_count").between(F.col("lower_count"), F.col("upper_count"))
    count_columns = ("actual_count", "expected_count", "lower_count", "upper_count")
    forecast = _with_prediction_interval(daily).filter(F.col("day") > 0)
    return forecast.select(
        "event_date", *SERIES_KEYS, *count_columns, (~in_range).alias("is_anomaly")
    )
