"""Filters and datasets for the operations dashboard. Visualisation is left to a BI tool."""

import operator
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    grouping,
    lit,
    map_from_entries,
    min_by,
    struct,
    try_element_at,
    weekofyear,
    when,
    zeroifnull,
)

from visitlake.functions import wall_clock
from visitlake.operators.ordering import number_dimension_rows
from visitlake.operators.reports import distribution
from visitlake.operators.star import join_doctors
from visitlake.schema import VISIT_MONTH

HOURS = range(24)


def doctor_names(doctors: DataFrame) -> DataFrame:
    """List the options for the doctor filter, numbered in the order they were first seen."""
    names = doctors.groupBy("doctor_name").agg(F.min("doctor_id").alias("first_id"))
    return number_dimension_rows(names, "first_id", "position").drop("first_id")


def first_doctor_name(doctors: DataFrame) -> Column:
    """Return the first non-null doctor name as a literal, or null, which matches no appointment."""
    named_doctors = doctors.filter(col("doctor_name").isNotNull())
    return lit(named_doctors.agg(min_by("doctor_name", "doctor_id")).first()[0]).cast(
        "string"
    )


def appointment_date_bounds(appointments: DataFrame) -> DataFrame:
    """Find the earliest and the latest appointment time, which bound the date filter."""
    return appointments.agg(
        F.min("appointment_datetime").alias("first_appointment"),
        F.max("appointment_datetime").alias("last_appointment"),
    )


def filter_by_doctor(df: DataFrame, name: str | Column | None) -> DataFrame:
    """Filter rows to one doctor name, across all specialties. None disables the filter."""
    return df if name is None else df.filter(col("doctor_name") == name)


def filter_by_date_range(
    appointments: DataFrame,
    start: date | datetime | None = None,
    end: date | datetime | None = None,
) -> DataFrame:
    """Filter to dated appointments from `start` to `end`, inclusive; None means unbounded.

    A datetime bound is an exact instant, while a date covers the whole day. If the table has a
    `visit_month` or a `visit_date`, those are filtered too, so the scan skips the other months'
    files and the other days' pages.
    """
    if end is not None and not isinstance(end, datetime):
        end = datetime.combine(end, time.max)
    visit_time = col("appointment_datetime")
    filtered = appointments.filter(visit_time.isNotNull())
    for bound, compare in ((start, operator.ge), (end, operator.le)):
        if bound is not None:
            bound_time = wall_clock.timestamp_ntz_literal(bound)
            filtered = filtered.filter(compare(visit_time, bound_time))
            bound_date = bound_time.cast("date")
            pruning_bounds = {
                VISIT_MONTH: wall_clock.month_key(bound_date),
                "visit_date": bound_date,
            }
            for name in pruning_bounds.keys() & filtered.columns:
                filtered = filtered.filter(compare(col(name), pruning_bounds[name]))
    return filtered


def add_calendar_columns(appointments: DataFrame) -> DataFrame:
    """Add the weekday name, hour, ISO week number and month of each appointment."""
    visit_time = col("appointment_datetime")
    return appointments.withColumns(
        {
            "day_of_week": wall_clock.weekday_name(visit_time),
            "hour": F.hour(visit_time),
            "week": weekofyear(visit_time),
            "month": wall_clock.month_label(visit_time),
        }
    )


def reporting_view(
    appointments: DataFrame,
    doctors: DataFrame,
    doctor: str | Column | None = None,
    start: date | datetime | None = None,
    end: date | datetime | None = None,
) -> DataFrame:
    """Return appointments filtered by doctor and date range, with doctor and calendar attributes.

    Both filters apply before the join. If `doctor` is None, visits with no known doctor are kept.
    """
    in_range = filter_by_date_range(appointments, start, end)
    join_type = "left" if doctor is None else "inner"
    return add_calendar_columns(
        join_doctors(in_range, filter_by_doctor(doctors, doctor), join_type)
    )


def appointment_timeline(view: DataFrame, minutes: Column) -> DataFrame:
    """Convert the rows of a `reporting_view` into intervals with the given duration in minutes."""
    start = col("appointment_datetime")
    return view.select(
        "appointment_id",
        "doctor_name",
        "specialty",
        start.alias("start_time"),
        wall_clock.add_minutes(start, minutes).alias("end_time"),
    )


def patient_age(patients: DataFrame, today: date) -> DataFrame:
    """Add `age` as the year of `today` minus the birth year, ignoring month and day."""
    return patients.withColumn("age", today.year - F.year("date_of_birth"))


def age_histogram(patients: DataFrame, today: date, width: int = 5) -> DataFrame:
    """Count the patients with a birth date in age bands of `width` years."""
    return (
        patient_age(patients.filter(col("date_of_birth").isNotNull()), today)
        .groupBy(wall_clock.bin_start(col("age"), width).alias("age_from"))
        .agg(F.count("*").alias("patient_count"))
        .select(
            "age_from", (col("age_from") + (width - 1)).alias("age_to"), "patient_count"
        )
    )


def gender_distribution(patients: DataFrame) -> DataFrame:
    """Return the count and share of patients for each gender."""
    return distribution(patients, "gender", "patient_count")


def load_by_weekday_hour(appointments: DataFrame) -> DataFrame:
    """Count the dated appointments by weekday and start hour."""
    return (
        add_calendar_columns(filter_by_date_range(appointments))
        .groupBy("day_of_week", "hour")
        .agg(F.count("*").alias("appointment_count"))
    )


def load_heatmap(appointments: DataFrame) -> DataFrame:
    """Pivot `load_by_weekday_hour` to one row per weekday, with the columns h00 to h23."""
    hourly_counts = (
        F.sum(when(col("hour") == hour, col("appointment_count")).otherwise(0))
        for hour in HOURS
    )
    return (
        load_by_weekday_hour(appointments)
        .groupBy("day_of_week")
        .agg(*(count.alias(f"h{hour:02}") for hour, count in zip(HOURS, hourly_counts)))
    )


def heatmap_cells(appointments: DataFrame) -> DataFrame:
    """Zero-fill `load_by_weekday_hour` for missing combinations of observed weekdays and hours.

    The counts are first aggregated into a single row, which holds at most 7 x 24 entries.
    """
    cell_key = struct("day_of_week", "hour")
    return (
        load_by_weekday_hour(appointments)
        .agg(
            collect_set("day_of_week").alias("days"),
            collect_set("hour").alias("hours"),
            map_from_entries(collect_list(struct(cell_key, "appointment_count"))).alias(
                "counts"
            ),
        )
        .withColumn("day_of_week", explode("days"))
        .withColumn("hour", explode("hours"))
        .withColumn("appointment_count", zeroifnull(try_element_at("counts", cell_key)))
        .select("day_of_week", "hour", "appointment_count")
    )


def doctor_workload(view: DataFrame) -> DataFrame:
    """Count the rows of a `reporting_view` per doctor name, across all specialties."""
    return (
        view.filter(col("doctor_name").isNotNull())
        .groupBy("doctor_name")
        .agg(F.count("*").alias("total_appointments"))
    )


def weekly_appointments(appointments: DataFrame, *, by_year: bool = False) -> DataFrame:
    """Count the dated appointments per ISO week number, and also per ISO year if `by_year` is set."""
    dated_appointments = add_calendar_columns(filter_by_date_range(appointments))
    year = wall_clock.iso_year(col("appointment_datetime")).alias("iso_year")
    keys = [year, "week"] if by_year else ["week"]
    return dated_appointments.groupBy(*keys).agg(F.count("*").alias("appointments"))


def filter_cube(appointments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Count the appointments per day and hour, for each doctor name and for all doctors.

    The workload, heatmap and weekly panels for any doctor and date range roll up from this cube.
    """
    time_slot_cols = ("visit_date", "hour")
    return (
        reporting_view(appointments, doctors)
        .withColumn("visit_date", col("appointment_datetime").cast("date"))
        .groupingSets(
            [("doctor_name", *time_slot_cols), time_slot_cols],
            "doctor_name",
            *time_slot_cols,
        )
        .agg(
            (grouping("doctor_name") == 1).alias("all_doctors"),
            F.count("*").alias("appointment_count"),
        )
        .filter(col("all_doctors") | col("doctor_name").isNotNull())
        .select("all_doctors", "doctor_name", *time_slot_cols, "appointment_count")
    )
