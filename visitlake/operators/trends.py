"""Visit breakdowns per specialty: by week, by reason and by patient demographics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_from_unix_date,
    desc,
    explode,
    grouping_id,
    lag,
    lit,
    row_number,
    sequence,
    try_divide,
    unix_date,
    weekofyear,
    year,
)

from visitlake.functions import wall_clock
from visitlake.functions.text import fold
from visitlake.operators.panels import filter_by_date_range
from visitlake.operators.reports import FOLLOW_UP_COUNTS, follow_up_counts
from visitlake.operators.skew import join_on
from visitlake.operators.star import join_doctors, join_patients, patient_profiles
from visitlake.schema import Star
from visitlake.scratch import materialize


def weekly_counts(appointments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Count dated appointments per specialty and week (starting Monday), omitting empty weeks."""
    week = wall_clock.week_start(col("appointment_datetime")).alias("week_start")
    return (
        join_doctors(filter_by_date_range(appointments), doctors)
        .groupBy("specialty", week)
        .agg(F.count("*").alias("appointment_count"))
    )


def fill_empty_weeks(counts: DataFrame) -> DataFrame:
    """Zero-fill missing weeks in `weekly_counts` so every specialty spans the overall date range."""
    week_starts = counts.agg(
        sequence(unix_date(F.min("week_start")), unix_date(F.max("week_start")), lit(7))
    ).scalar()
    date_spine = (
        counts.select("specialty")
        .distinct()
        .withColumn("mondays", week_starts)
        .select("specialty", explode("mondays").alias("monday"))
        .select("specialty", date_from_unix_date("monday").alias("week_start"))
    )
    filled = join_on(date_spine, counts, ["specialty", "week_start"], nulls_match=True)
    return filled.fillna({"appointment_count": 0})


def weekly_growth_trend(
    appointments: DataFrame, doctors: DataFrame, weeks: int = 4
) -> DataFrame:
    """Compute each specialty's weekly volume, week-over-week change and moving average over `weeks`."""
    window = Window.partitionBy("specialty").orderBy("week_start")
    count = col("appointment_count")
    return fill_empty_weeks(materialize(weekly_counts(appointments, doctors))).select(
        "specialty",
        "week_start",
        wall_clock.iso_year(col("week_start")).alias("iso_year"),
        weekofyear("week_start").alias("iso_week"),
        count,
        (count - lag(count).over(window)).alias("weekly_change"),
        avg(count).over(window.rowsBetween(1 - weeks, 0)).alias("moving_average"),
    )


def top_reasons_by_specialty(
    appointments: DataFrame, doctors: DataFrame, limit: int = 5
) -> DataFrame:
    """List each specialty's most common reasons (case-insensitive) with their shares.

    Totals use a separate aggregation rather than a second window. With the ranking as the only
    window function, Spark can limit each task to its top rows per group before the shuffle.
    """
    counts = materialize(
        join_doctors(appointments, doctors)
        .groupBy("specialty", "reason")
        .count()
        .groupBy("specialty", fold(col("reason")).alias("reason"))
        .agg(F.sum("count").alias("appointment_count"))
    ).filter(col("reason").isNotNull())
    rank_window = Window.partitionBy("specialty").orderBy(
        desc("appointment_count"), "reason"
    )
    ranked = counts.withColumn("position", row_number().over(rank_window))
    top_reasons = ranked.filter(col("position") <= limit)
    totals = counts.groupBy("specialty").agg(F.sum("appointment_count").alias("total"))
    return join_on(top_reasons, totals, ["specialty"], nulls_match=True).select(
        "specialty",
        col("position").cast("bigint"),
        "reason",
        "appointment_count",
        (col("appointment_count") / col("total")).alias("share"),
    )


def follow_up_by_demographics(star: Star, band_years: int = 10) -> DataFrame:
    """Compute the follow-up rate for every combination of specialty, gender and age band.

    The `rolled_up` bitmask distinguishes subtotals from real nulls: 4 for specialty, 2 for gender
    and 1 for age band. The eight grouping sets are built from pre-aggregated counts, not raw visits.
    """
    dimensions = ("specialty", "gender", "age_from")
    age = year("appointment_datetime") - year("date_of_birth")
    visits = join_patients(
        join_doctors(star.appointments, star.doctors), patient_profiles(star.patients)
    ).withColumn("age_from", wall_clock.bin_start(age, band_years))
    return (
        follow_up_counts(visits, *dimensions)
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *(F.sum(name).alias(name) for name in FOLLOW_UP_COUNTS),
        )
        .select("rolled_up", *dimensions, *FOLLOW_UP_COUNTS)
        .withColumn("follow_up_rate", try_divide("follow_ups", "flagged"))
    )
