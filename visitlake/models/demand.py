"""Forecast weekly appointment demand per specialty.

A forecast is the specialty's baseline level times a weekly seasonal factor. Individual specialties
are too noisy to show seasonality, so the factors come from network-wide totals in prior years.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from visitlake.operators.skew import join_on
from visitlake.operators.trends import weekly_counts
from visitlake.scratch import materialize

RECENT_WEEKS = 12
WEEKS_PER_YEAR = 52
# Pseudo-count of weekly visits that shrinks seasonal factors towards 1 when history is sparse.
SEASON_PRIOR_VISITS = 50
# The weekly volume at which a specialty's recent and yearly means get equal weight.
CREDIBILITY_VISITS = 20
# A recent mean this many standard errors from the yearly mean is a level shift and is used as is.
SIGNIFICANT_CHANGE_THRESHOLD = 3


def weekly_demand_forecast(
    appointments: DataFrame, doctors: DataFrame, first_monday: date, weeks: int = 12
) -> DataFrame:
    """Forecast `weeks` weeks using visits before `first_monday`, and include `actual` counts."""
    if first_monday.weekday() != 0:
        raise ValueError(f"{first_monday} is not a Monday")
    if not 0 < weeks < WEEKS_PER_YEAR - RECENT_WEEKS:
        raise ValueError(f"weeks must be from 1 to {WEEKS_PER_YEAR - RECENT_WEEKS - 1}")
    origin = lit(first_monday.isoformat()).cast("date")
    week_offset = (datediff("week_start", origin) / 7).cast("int")
    counts = materialize(
        weekly_counts(appointments, doctors).withColumn("week", week_offset)
    )
    history = counts.filter(col("week") < 0)

    forecasts = (
        _estimate_baseline_levels(history)
        .withColumn("factors", lit(_seasonal_factors(history, weeks)))
        .select("specialty", "level", posexplode("factors").alias("week", "factor"))
    )
    return join_on(forecasts, counts, ["specialty", "week"], nulls_match=True).select(
        "specialty",
        date_add(origin, col("week") * 7).alias("week_start"),
        (col("level") * col("factor")).alias("forecast"),
        zeroifnull("appointment_count").alias("actual"),
    )


def _estimate_baseline_levels(history: DataFrame) -> DataFrame:
    """Blend each specialty's recent mean with its more stable, growth-adjusted yearly mean."""
    recent_mean = _mean_weekly_count(-RECENT_WEEKS, -1)
    yearly_mean = _mean_weekly_count(-WEEKS_PER_YEAR, -1)
    growth = history.agg(zeroifnull(try_divide(recent_mean, yearly_mean))).scalar()
    means = history.groupBy("specialty").agg(
        recent_mean.alias("recent"), yearly_mean.alias("yearly")
    )
    expected_mean = col("yearly") * growth
    deviation = col("recent") - expected_mean
    is_noise = F.abs(deviation) < SIGNIFICANT_CHANGE_THRESHOLD * sqrt(
        expected_mean / RECENT_WEEKS
    )
    recent_weight = when(
        is_noise, col("recent") / (col("recent") + CREDIBILITY_VISITS)
    ).otherwise(1)
    return means.withColumn("level", expected_mean + recent_weight * deviation)


def _seasonal_factors(history: DataFrame, weeks: int) -> list[float]:
    """Estimate each forecast week's ratio to the recent window from the same weeks in prior years.

    Only network-wide weekly totals are collected to the driver. Taking medians over adjacent weeks
    and then across years prevents a bulk load or an outlier year from being read as seasonality.
    A year is only included if the history covers the start of its "recent" window.
    """
    totals = dict(history.groupBy("week").sum("appointment_count").collect())
    origins = range(
        -WEEKS_PER_YEAR, min(totals, default=0) + RECENT_WEEKS - 1, -WEEKS_PER_YEAR
    )

    def smoothed_median(first_week: int, last_week: int) -> float:
        counts = [totals.get(week, 0) for week in range(first_week, last_week + 1)]
        return np.median(counts) + SEASON_PRIOR_VISITS

    def estimate_factor(week: int) -> float:
        yearly_ratios = [
            smoothed_median(o + week - 1, o + week + 1)
            / smoothed_median(o - RECENT_WEEKS, o - 1)
            for o in origins
        ]
        return float(np.median(yearly_ratios or [1]))

    return [estimate_factor(week) for week in range(weeks)]


def _mean_weekly_count(first_week: int, last_week: int) -> Column:
    """Average the counts over an inclusive range of weeks, treating missing weeks as zero."""
    count_in_range = when(
        col("week").between(first_week, last_week), col("appointment_count")
    )
    return zeroifnull(F.sum(count_in_range)) / (last_week - first_week + 1)
