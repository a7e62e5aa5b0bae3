"""Approximate queries with stated error bounds, for when exact results need a costly shuffle."""

from pyspark.sql import DataFrame, SparkSession

from visitlake.operators import sketches
from visitlake.scratch import new_scratch_path
from visitlake.sources.dataset import Dataset
from visitlake.sources.tables import save


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly patient sketches and estimate distinct patients per month and overall."""
    dataset = Dataset(spark, data_dir)
    sketches_df = sketches.monthly_patient_sketches(
        dataset.read("appointments"), dataset.read("doctors")
    )
    return sketches.distinct_patients_by_month(
        save(sketches_df, new_scratch_path(spark, "sketches"))
    )


def approx_visit_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of patient age at visit time for each specialty."""
    return sketches.visit_age_quartiles(Dataset(spark, data_dir).star())


def approx_frequent_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reasons given for at least 0.5% of visits, with count error within 0.1% of the total."""
    return sketches.frequent_reasons(Dataset(spark, data_dir).read("appointments"))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw column to profile a batch cheaply."""
    return sketches.column_cardinality(Dataset(spark, data_dir).read("bronze_records"))
