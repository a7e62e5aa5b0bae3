"""Standard reports, available individually or as a single run."""

from pyspark.sql import DataFrame, SparkSession

from visitlake.operators import cleaning, reports
from visitlake.plans import reporting
from visitlake.scratch import new_scratch_path
from visitlake.sources.dataset import Dataset


def sql_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the star table schemas, write all standard reports, and return their rows."""
    star = Dataset(spark, data_dir).star(verify=True)
    return reporting.report_lines(
        reporting.run_reports(star, new_scratch_path(spark, "reports"))
    )


def headline_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients, doctors, appointments and rejected records."""
    dataset = Dataset(spark, data_dir)
    rejected_df = cleaning.rejected_records(dataset.read("silver_records"))
    return reports.headline_counts(dataset.star(), rejected_df)


def specialty_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the doctor count, share and rank for each specialty."""
    return reports.specialty_distribution(Dataset(spark, data_dir).read("doctors"))


def appointments_by_doctor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank doctors by appointment count."""
    dataset = Dataset(spark, data_dir)
    return reports.appointments_by_doctor(
        dataset.read("appointments"), dataset.read("doctors")
    )


def follow_up_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank specialties by follow-up rate."""
    dataset = Dataset(spark, data_dir)
    return reports.follow_up_by_specialty(
        dataset.read("appointments"), dataset.read("doctors")
    )


def top_patients_by_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten patient names by visit count."""
    dataset = Dataset(spark, data_dir)
    return reports.top_patients_by_visits(
        dataset.read("appointments"), dataset.read("patients")
    )


def monthly_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appointments per calendar month."""
    return reports.monthly_appointments(Dataset(spark, data_dir).read("appointments"))
