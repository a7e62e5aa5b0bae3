"""Queries that clean the bronze records and report on their data quality."""

from pyspark.sql import DataFrame, SparkSession

from visitlake.operators import cleaning, profiling
from visitlake.plans.repairs import reparse_month_first_dates
from visitlake.plans.stages import write_silver
from visitlake.schema import BRONZE, DATE_FIELDS
from visitlake.scratch import new_scratch_path
from visitlake.sources.dataset import Dataset
from visitlake.sources.lake import Lake
from visitlake.sources.tables import Table


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a silver layer of typed, standardised records, keeping the first record per visit."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    write_silver(Dataset(spark, data_dir).table("bronze_records"), lake)
    return lake.table("silver").read()


def month_first_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, reparse the dates of month-first files, and return the resulting changes."""
    bronze = Dataset(spark, data_dir).table("bronze_records")
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    write_silver(bronze, lake)
    return reparse_month_first_dates(bronze, lake)


def parse_mixed_datetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's birth date and visit time as day-first, repairing out-of-range days."""
    parsed = cleaning.parse_mixed_datetimes(_read_bronze(spark, data_dir))
    return parsed.select("row_order", *DATE_FIELDS)


def standardize_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each record's gender and follow-up flag, and trim padded text."""
    standardized = cleaning.standardize_fields(_read_bronze(spark, data_dir))
    return standardized.drop(*DATE_FIELDS, "ingestion_date", "source_file")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each raw field, as an initial profile of a delivery."""
    return profiling.null_profile(_read_bronze(spark, data_dir))


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw dates and codes that cleaning would silently convert to null."""
    return profiling.unreadable_values(_read_bronze(spark, data_dir))


def repaired_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the invalid dates that cleaning adjusts to another day, so they can be reviewed."""
    return profiling.repaired_dates(_read_bronze(spark, data_dir))


def date_order_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect month-first files, whose ambiguous dates are incorrectly parsed as day-first."""
    return profiling.date_order_by_file(_read_bronze(spark, data_dir))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each dropped duplicate to its surviving record, and show where they differ."""
    return profiling.duplicate_audit(_read_bronze(spark, data_dir))


def file_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each source file's data quality to identify senders that need attention."""
    return profiling.file_quality_scores(_read_bronze(spark, data_dir))


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the row counts of bronze, silver and rejected."""
    return profiling.layer_row_counts(_read_bronze(spark, data_dir))


def bronze_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export bronze as standard CSV and read it back, preserving the raw text."""
    csv_table = Table(spark, new_scratch_path(spark, "export"), BRONZE, "csv")
    csv_table.replace(_read_bronze(spark, data_dir))
    return csv_table.read()


def _read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("bronze_records")
