"""Queries for the operations dashboard: individual datasets and a full refresh."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from visitlake.operators import cleaning, panels
from visitlake.plans import reporting
from visitlake.scratch import new_scratch_path
from visitlake.sources.dataset import Dataset

# The as-of date for ages and the date filter range. Both are fixed for reproducible results.
TODAY = date(2023, 12, 31)
PERIOD = {"start": datetime(2020, 7, 1), "end": datetime(2023, 6, 1)}


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every dashboard dataset for the first doctor and PERIOD, and return all chart cells."""
    dataset = Dataset(spark, data_dir)
    star = dataset.star()
    saved_datasets = reporting.refresh_dashboard(
        star._replace(appointments=dataset.bookings()),
        cleaning.rejected_records(dataset.read("silver_records")),
        new_scratch_path(spark, "dashboard"),
        today=TODAY,
        doctor=panels.first_doctor_name(star.doctors),
        **PERIOD,
    )
    return reporting.dashboard_cells(saved_datasets)


def dashboard_filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize hourly counts per doctor and overall to avoid a rescan when filters change."""
    dataset = Dataset(spark, data_dir)
    return reporting.refresh_filter_cube(
        dataset.read("appointments"),
        dataset.read("doctors"),
        new_scratch_path(spark, "dashboard"),
    )


def doctor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the doctor filter options in order of first appearance."""
    return panels.doctor_names(Dataset(spark, data_dir).read("doctors"))


def appointment_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest appointment times as bounds for the date filter."""
    return panels.appointment_date_bounds(Dataset(spark, data_dir).read("appointments"))


def reporting_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all doctors' appointments within PERIOD, with doctor and calendar attributes."""
    dataset = Dataset(spark, data_dir)
    return panels.reporting_view(
        dataset.read("appointments"), dataset.read("doctors"), **PERIOD
    )


def appointment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end times of the first doctor's appointments."""
    dataset = Dataset(spark, data_dir)
    doctors_df = dataset.read("doctors")
    view_df = panels.reporting_view(
        dataset.bookings(), doctors_df, panels.first_doctor_name(doctors_df)
    )
    return panels.appointment_timeline(view_df, col("duration_minutes"))


def patient_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's age as the year of TODAY minus their birth year."""
    return panels.patient_age(Dataset(spark, data_dir).read("patients"), TODAY)


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by five-year age band as of TODAY."""
    return panels.age_histogram(Dataset(spark, data_dir).read("patients"), TODAY)


def gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of patients by gender."""
    return panels.gender_distribution(Dataset(spark, data_dir).read("patients"))


def load_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appointments by weekday and hour to identify peak times."""
    return panels.load_by_weekday_hour(Dataset(spark, data_dir).read("appointments"))


def load_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot appointment counts into one row per weekday and one column per hour."""
    return panels.load_heatmap(Dataset(spark, data_dir).read("appointments"))


def doctor_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appointments with a non-null date by doctor name."""
    dataset = Dataset(spark, data_dir)
    view_df = panels.reporting_view(
        dataset.read("appointments"), dataset.read("doctors")
    )
    return panels.doctor_workload(view_df)


def weekly_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appointments by week of year for the trend line."""
    return panels.weekly_appointments(Dataset(spark, data_dir).read("appointments"))
