"""Queries on silver records: the rejected layer, the gold star schema and the silver CSV export."""

from pyspark.sql import DataFrame, SparkSession

from visitlake.operators import star
from visitlake.plans import exports, stages
from visitlake.schema import APPOINTMENTS, SILVER, Star
from visitlake.scratch import new_scratch_path
from visitlake.sources.dataset import Dataset
from visitlake.sources.lake import Lake
from visitlake.sources.tables import create_empty_df


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy records with no patient name to the rejected layer for manual review."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    if (
        stages.write_rejected(Dataset(spark, data_dir).table("silver_records"), lake)
        is None
    ):
        return create_empty_df(spark, SILVER)
    return lake.table("rejected").read()


def gold_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold star schema and its summary, and return the appointments fact table."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    stages.write_gold(Dataset(spark, data_dir).table("silver_records"), lake)
    return lake.star().appointments.select(APPOINTMENTS.columns)


def gold_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the patient dimension, keyed by a hash of name and birth date."""
    return star.patient_dimension(_read_silver(spark, data_dir))


def gold_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the doctor dimension, assigning surrogate keys in order of first appearance."""
    return star.doctor_dimension(_read_silver(spark, data_dir))


def gold_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-row star schema summary from silver without assigning sequential IDs."""
    silver_df = _read_silver(spark, data_dir)
    doctors_df = star.doctor_first_occurrences(silver_df).withColumnRenamed(
        "row_order", "doctor_id"
    )
    return star.summary_stats(
        Star(star.patient_dimension(silver_df), doctors_df, silver_df)
    )


def silver_csv_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export silver to CSV with feed headers, then reload typed columns with normalized names."""
    path = new_scratch_path(spark, "export")
    exports.export_silver_csv(_read_silver(spark, data_dir), path)
    return exports.reload_silver_csv(spark, path)


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("silver_records")
