"""Standard reports on the star schema.

Appointments are pre-aggregated by key before joining to a dimension, so even the busiest doctor
or patient contributes only one row and cannot skew the join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    when,
)

from visitlake.functions import wall_clock
from visitlake.functions.ratios import percentage
from visitlake.operators.frames import cross_join_aggregates, union_all
from visitlake.operators.ordering import with_rank
from visitlake.schema import DOCTOR_FIELDS, Star

FOLLOW_UP_COUNTS = ("total_appointments", "flagged", "follow_ups")


def headline_counts(star: Star, rejected: DataFrame) -> DataFrame:
    """Return the row counts of the three star tables and the rejected layer as a single row."""
    tables = {f"total_{spec.name}": df for spec, df in star.tables()}
    tables["rejected_records"] = rejected
    return cross_join_aggregates(
        *(df.agg(count("*").alias(name)) for name, df in tables.items())
    )


def table_totals(star: Star, **count_exprs: Column) -> DataFrame:
    """Return one row count per star table, using `count_exprs` for any pre-aggregated tables."""
    return union_all(
        df.agg(lit(name), count_exprs.get(name, count("*"))).toDF(
            "table_name", "row_count"
        )
        for name, df in star._asdict().items()
    )


def sort_report(report: DataFrame) -> DataFrame:
    """Sort a report by `position`, breaking ties on the other columns for deterministic output."""
    return report.orderBy("position", *report.drop("position").columns)


def distribution(df: DataFrame, column: str, count_column: str) -> DataFrame:
    """Count the rows per value, including null, and compute each value's `share` of the total."""
    total = df.agg(count("*")).scalar()
    counts = df.groupBy(column).agg(count("*").alias(count_column))
    return counts.withColumn("share", col(count_column) / total)


def specialty_distribution(doctors: DataFrame) -> DataFrame:
    """Rank specialties by their number of doctors."""
    shares = distribution(doctors, "specialty", "doctor_count")
    return with_rank(shares, "doctor_count", no_larger_than=doctors)


def appointments_by_doctor(appointments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Rank doctors (name and specialty) by appointment count, omitting those with none."""
    return rank_doctors(follow_up_counts(appointments, "doctor_id"), doctors)


def rank_doctors(counts: DataFrame, doctors: DataFrame) -> DataFrame:
    """Build `appointments_by_doctor` from `follow_up_counts` grouped by at least doctor_id."""
    appointment_count = F.sum("total_appointments").alias("appointment_count")
    totals = (
        counts.join(doctors, "doctor_id").groupBy(*DOCTOR_FIELDS).agg(appointment_count)
    )
    return with_rank(totals, "appointment_count", no_larger_than=doctors)


def follow_up_counts(visits: DataFrame, *keys: Column | str) -> DataFrame:
    """Count the visits, non-null follow-up flags and true follow-up flags in each group."""
    return visits.groupBy(*keys).agg(
        count("*").alias("total_appointments"),
        count("follow_up").alias("flagged"),
        count_if("follow_up").alias("follow_ups"),
    )


def follow_up_rates(counts: DataFrame) -> DataFrame:
    """Sum `follow_up_counts` per specialty and compute the follow-up percentage of non-null flags.

    A specialty that never records the flag gets nulls, since zero would imply that no visit needs
    a follow-up.
    """
    flagged = F.sum("flagged")
    follow_ups = F.sum("follow_ups")
    return counts.groupBy("specialty").agg(
        F.sum("total_appointments").alias("total_appointments"),
        when(flagged > 0, follow_ups).alias("follow_ups"),
        percentage(follow_ups, flagged).alias("follow_up_percentage"),
    )


def follow_up_by_specialty(appointments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Rank specialties by follow-up rate."""
    return rank_specialties(follow_up_counts(appointments, "doctor_id"), doctors)


def rank_specialties(counts: DataFrame, doctors: DataFrame) -> DataFrame:
    """Build `follow_up_by_specialty` from `follow_up_counts` grouped by at least doctor_id."""
    rates = follow_up_rates(counts.join(doctors, "doctor_id"))
    return with_rank(rates, "follow_up_percentage", no_larger_than=doctors)


def top_patients_by_visits(
    appointments: DataFrame, patients: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top patients by visit count, grouped by name. Ties sort by name, nulls first."""
    sort_order = (desc("visit_count"), asc_nulls_first("patient_name"))
    return (
        appointments.groupBy("patient_id")
        .count()
        .join(patients.select("patient_id", "patient_name").distinct(), "patient_id")
        .groupBy("patient_name")
        .agg(F.sum("count").alias("visit_count"))
        .orderBy(*sort_order)
        .limit(limit)
        .withColumn(
            "position", row_number().over(Window.orderBy(*sort_order)).cast("bigint")
        )
    )


def monthly_counts(visits: DataFrame) -> DataFrame:
    """Count visits per month, omitting empty months. Undated visits fall under a null month."""
    month = wall_clock.month_start(col("appointment_datetime")).alias("month")
    return (
        visits.groupBy(month)
        .agg(count("*").alias("appointment_count"))
        .withColumn("month", wall_clock.month_label(col("month")))
    )


def monthly_appointments(appointments: DataFrame) -> DataFrame:
    """Return `monthly_counts` numbered in chronological order."""
    return number_months(monthly_counts(appointments))


def number_months(months: DataFrame) -> DataFrame:
    """Number months chronologically, nulls first. One row per month keeps the global window small."""
    position = row_number().over(Window.orderBy(asc_nulls_first("month")))
    return months.withColumn("position", position.cast("bigint"))
