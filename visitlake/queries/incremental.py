"""Queries that treat the silver records as an incremental batch for the existing star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from visitlake.operators import merging, profiling
from visitlake.plans.incremental import MonthlyReport, StarStore
from visitlake.schema import APPOINTMENTS
from visitlake.scratch import new_scratch_path
from visitlake.sources.dataset import Dataset
from visitlake.sources.tables import BATCH_COLUMN


def merge_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming patients into a copy of the dimension, leaving one row per key."""
    dataset = Dataset(spark, data_dir)
    store = StarStore(spark, new_scratch_path(spark, "star"))
    store.seed(patients=dataset.read("patients"))
    store.merge_patients(dataset.read("silver_records"))
    return store.patients.read()


def merge_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new doctors into a copy of the dimension, preserving existing IDs."""
    dataset = Dataset(spark, data_dir)
    store = StarStore(spark, new_scratch_path(spark, "star"))
    store.seed(doctors=dataset.read("doctors"))
    store.merge_doctors(dataset.read("silver_records"))
    return store.doctors.read()


def incremental_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batch into a copy of the star schema and return all appointments.

    Visits that already exist are skipped.
    """
    dataset = Dataset(spark, data_dir)
    store = StarStore(spark, new_scratch_path(spark, "star"))
    store.seed(*dataset.star())
    store.load(dataset.read("silver_records"))
    is_new = (col(BATCH_COLUMN) > 0).alias("is_new")
    return store.appointments.read_numbered().select(*APPOINTMENTS.columns, is_new)


def monthly_report_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly report, then add the batch's new visits, including late arrivals."""
    dataset = Dataset(spark, data_dir)
    report = MonthlyReport(spark, new_scratch_path(spark, "report"))
    report.update(dataset.read("silver_records"), dataset.read("appointments"))
    return report.read()


def resent_visit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the field changes in re-sent visits that an insert-only load discards."""
    dataset = Dataset(spark, data_dir)
    return merging.resent_visit_changes(
        dataset.read("silver_records"),
        dataset.read("appointments"),
        dataset.read("doctors"),
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag from visit to ingestion to determine when monthly totals are final."""
    return profiling.late_arrival_profile(
        Dataset(spark, data_dir).read("silver_records")
    )
