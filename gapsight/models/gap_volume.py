"""Forecast each service unit's gaps for the coming week, to plan the follow-up work.

Per-unit counts are too sparse to model, so the forecast is top-down: total volume is forecast from
its weekday profile and recent trend, then allocated to units by their historical share.

One-off spikes are common. The weekday profile therefore uses medians, and daily counts are clipped
to the range of random variation before they enter the trend or a unit's share. The trend slope is
shrunk according to its standard error, so one model handles noisy and clean series of any volume.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from statistics import mean, median

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapsight.defaults import KEYWORD, PERIOD
from gapsight.functions.dates import DayRange
from gapsight.plans.verdicts import classify_records
from gapsight.sources.tables import load_orders_and_contracts
from gapsight.storage.scratch import materialize

UNIT_COLUMN = "service_unit_no"

HORIZON_DAYS = 7
TREND_DAYS = 28

# Half-life of the exponential decay that weights daily counts in a unit's share.
HALF_LIFE_DAYS = 28

# A spike inflates the initial level, and thus its own clipping threshold. Each pass reduces that.
_CLIPPING_PASSES = 2
_TREND_PASSES = 20


def forecast_gaps(
    service_orders: DataFrame,
    product_contracts: DataFrame,
    keyword: str,
    history: DayRange,
) -> DataFrame:
    """Return the following week's forecast and actual gaps for units with a gap in ``history``."""
    horizon = DayRange.after(history.last, HORIZON_DAYS)
    in_date_range = DayRange(history.first, horizon.last).contains("created_date")
    records = classify_records(
        service_orders.filter(in_date_range & F.isnotnull(UNIT_COLUMN)),
        product_contracts,
        keyword,
        UNIT_COLUMN,
    )
    counts = materialize(
        records.filter("is_gap").groupBy(UNIT_COLUMN, "created_date").count()
    )
    history_counts = counts.filter(history.contains("created_date"))
    actuals = counts.filter(horizon.contains("created_date"))

    totals = dict.fromkeys(history, 0) | dict(
        history_counts.groupBy("created_date").sum("count").collect()
    )
    profile = _compute_weekday_profile(totals)
    volumes = F.lit(_extrapolate_trend(totals, profile, horizon))
    volume = volumes[F.datediff("forecast_date", F.lit(horizon.first))]

    levels = _estimate_unit_levels(history_counts, history, profile)
    share = F.col("level") / levels.agg(F.sum("level")).scalar()
    return (
        levels.select(UNIT_COLUMN, share.alias("share"))
        .withColumn("forecast_date", horizon.explode())
        .join(
            actuals.toDF(UNIT_COLUMN, "forecast_date", "actual_gaps"),
            [UNIT_COLUMN, "forecast_date"],
            "left",
        )
        .select(
            UNIT_COLUMN,
            "forecast_date",
            F.zeroifnull("actual_gaps").alias("actual_gaps"),
            F.round(F.col("share") * volume, 4).alias("forecast_gaps"),
        )
    )


def _compute_weekday_profile(totals: Mapping[date, int]) -> list[float]:
    """Return each weekday's median ratio to the centered 7-day moving average, Monday first."""
    days = sorted(totals)
    ratios: list[list[float]] = [[] for _ in range(7)]
    for i in range(3, len(days) - 3):
        moving_avg = mean(totals[day] for day in days[i - 3 : i + 4])
        # Flooring both terms at 0.5 keeps the ratio defined and positive in a low-volume week.
        ratios[days[i].weekday()].append(
            max(totals[days[i]], 0.5) / max(moving_avg, 0.5)
        )
    return [median(weekday_ratios or [1.0]) for weekday_ratios in ratios]


def _extrapolate_trend(
    totals: Mapping[date, int], profile: list[float], horizon: DayRange
) -> list[float]:
    """Forecast the daily totals in ``horizon`` from a linear trend fitted to recent totals."""
    points = {
        (day - horizon.first).days: totals[day] / profile[day.weekday()]
        for day in sorted(totals)[-TREND_DAYS:]
    }
    for _ in range(_TREND_PASSES):
        trend = _fit_line_with_shrinkage(points)
        mean_abs_error = mean(abs(y - trend(x)) for x, y in points.items())
        points = {
            x: min(y, trend(x) + 3 * mean_abs_error + 0.5) for x, y in points.items()
        }
    return [trend(x) * profile[day.weekday()] for x, day in enumerate(horizon)]


def _fit_line_with_shrinkage(points: Mapping[int, float]) -> Callable[[int], float]:
    """Fit a least-squares line, shrinking a noisy slope toward 0 and flooring predictions at 0."""
    x_mean = mean(points)
    y_mean = mean(points.values())
    x_sum_squares = sum((x - x_mean) ** 2 for x in points) or 1
    slope = sum((x - x_mean) * y for x, y in points.items()) / x_sum_squares
    residual_sum_squares = sum(
        (y - y_mean - slope * (x - x_mean)) ** 2 for x, y in points.items()
    )
    slope_variance = residual_sum_squares / max(len(points) - 2, 1) / x_sum_squares
    shrunk_slope = slope**3 / (slope**2 + slope_variance or 1)
    return lambda x: max(y_mean + shrunk_slope * (x - x_mean), 0.0)


def _estimate_unit_levels(
    counts: DataFrame, history: DayRange, profile: list[float]
) -> DataFrame:
    """Estimate each unit's recency-weighted, deseasonalized gap rate, including zero-gap days."""

    def decay_weight(day: date) -> float:
        return 0.5 ** ((history.last - day).days / HALF_LIFE_DAYS)

    exposure = sum(decay_weight(day) * profile[day.weekday()] for day in history)
    weight = F.pow(
        0.5, F.datediff(F.lit(history.last), "created_date") / HALF_LIFE_DAYS
    )
    level_contribution = weight * F.col("credited") / exposure

    clipped = counts.withColumn("credited", F.col("count"))
    for _ in range(_CLIPPING_PASSES):
        level = F.sum(level_contribution).over(Window.partitionBy(UNIT_COLUMN))
        expected = level * F.lit(profile)[F.weekday("created_date")]
        clipped = clipped.withColumn(
            "credited", F.least("count", expected + 3 * F.sqrt(expected) + 1)
        )
    return clipped.groupBy(UNIT_COLUMN).agg(F.sum(level_contribution).alias("level"))


def gap_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    keyword: str = KEYWORD,
    history: DayRange = PERIOD,
) -> DataFrame:
    """Return next week's forecast and actual uncovered order counts per service unit and day."""
    return forecast_gaps(*load_orders_and_contracts(spark, data_dir), keyword, history)
