"""Queries that ingest and audit the raw CSV feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from visitlake.operators import cleaning, ingest, reports
from visitlake.operators.frames import repartition_for_write
from visitlake.plans.stages import write_bronze
from visitlake.schema import INGESTED, RECORD_KEY
from visitlake.scratch import new_scratch_path
from visitlake.sources.dataset import Dataset
from visitlake.sources.lake import Lake
from visitlake.sources.tables import save

# Ingestion timestamp added to each record, fixed for reproducible results.
INGESTED_AT = datetime(2025, 1, 1)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV lines with varying field counts into bronze, repairing dates split by a comma."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    write_bronze(Dataset(spark, data_dir).path("feed_lines"), lake, INGESTED_AT)
    return lake.table("bronze").read().select(INGESTED.names)


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines with invalid quoting or too many fields so they can be fixed upstream."""
    malformed_df = ingest.malformed_lines(Dataset(spark, data_dir).read("feed_lines"))
    return save(
        repartition_for_write(malformed_df), new_scratch_path(spark, "quarantine")
    )


def repaired_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List lines whose split date was rejoined during ingestion so the repair can be audited."""
    return ingest.repaired_lines(Dataset(spark, data_dir).read("feed_lines"))


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines by parse status and flag files with an unexpected header."""
    return ingest.file_audit(Dataset(spark, data_dir).read("feed_lines"))


def follow_up_from_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute follow-up rates by specialty from raw files without writing intermediate layers."""
    records_df = ingest.feed_records(Dataset(spark, data_dir).read("feed_lines"))
    normalized_df = cleaning.normalize_for_dedup(records_df).select(
        *RECORD_KEY,
        "specialty",
        "follow_up",
        struct("source_file", "line_no").alias("row_order")
    )
    visits_df = cleaning.dedup_keep_first(normalized_df)
    return reports.follow_up_rates(reports.follow_up_counts(visits_df, "specialty"))
