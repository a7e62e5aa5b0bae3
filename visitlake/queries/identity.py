"""Queries for patient identity resolution and pseudonymization."""

from pyspark.sql import DataFrame, SparkSession

from visitlake.operators import cleaning, identity
from visitlake.operators.star import join_patients
from visitlake.plans import exports, repairs
from visitlake.schema import APPOINTMENTS, PATIENT_FIELDS
from visitlake.scratch import new_scratch_path
from visitlake.sources.dataset import Dataset

# Placeholder secret that makes the example export reproducible. It provides no security.
EXAMPLE_SECRET = "test-only"


def patient_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of likely duplicate patient keys caused by a typo or a swapped day and month."""
    return identity.patient_match_candidates(Dataset(spark, data_dir).read("patients"))


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mapping from each patient key to its resolved person ID."""
    patients_df = Dataset(spark, data_dir).read("patients")
    return exports.export_person_map(patients_df, new_scratch_path(spark, "export"))


def patient_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema with deduplicated patients and return visits joined to patients."""
    star = Dataset(spark, data_dir).star()
    merged_star = repairs.consolidate_patients(star, new_scratch_path(spark, "star"))
    return join_patients(merged_star.appointments, merged_star.patients, "left").select(
        *APPOINTMENTS.columns, *PATIENT_FIELDS, "former_patient_id", "record_count"
    )


def rejected_record_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a patient for each record with no name by matching on birth date and doctor."""
    dataset = Dataset(spark, data_dir)
    rejected_df = cleaning.rejected_records(dataset.read("silver_records"))
    return identity.rejected_record_recovery(rejected_df, dataset.star())


def legacy_key_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map legacy patient keys built from misparsed birth dates to their current keys."""
    return identity.legacy_key_crosswalk(
        Dataset(spark, data_dir).read("bronze_records")
    )


def pseudonymous_visit_export(
    spark: SparkSession, data_dir: str, secret: str = EXAMPLE_SECRET
) -> DataFrame:
    """Export visits for analysts, replacing patient identifiers with a token keyed by `secret`."""
    star = Dataset(spark, data_dir).star()
    return exports.export_pseudonymous_visits(
        star, secret, new_scratch_path(spark, "export")
    )
