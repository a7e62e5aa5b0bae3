"""Merge a new batch of silver records into an existing star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from visitlake.operators.frames import first_per_key, unpivot_measures, union_all
from visitlake.operators.ordering import number_dimension_rows
from visitlake.operators.skew import (
    join_on,
    skew_aware_join,
    measured,
    split_duplicate_candidates,
    apply_bloom_filter,
)
from visitlake.operators.star import (
    attach_patient_key,
    attach_visit_month,
    doctor_first_occurrences,
    join_doctors,
)
from visitlake.schema import (
    DOCTOR_FIELDS,
    DOCTORS,
    VISIT_DETAILS,
    VISIT_KEY,
    VISIT_MONTH,
)


def get_max_id(table: DataFrame, key: str) -> int:
    """Return the maximum key, or 0 for an empty table, to use as the offset for new IDs."""
    return table.agg(zeroifnull(F.max(key))).first()[0]


def aggregate_incoming_patients(silver: DataFrame) -> DataFrame:
    """Aggregate to one row per patient key: earliest name and birth date, latest non-null gender.

    `gender_order` is the `row_order` that the gender comes from; both are null if none was given.
    """
    gender_order = when(col("gender").isNotNull(), col("row_order"))
    return (
        attach_patient_key(silver)
        .groupBy("patient_id")
        .agg(
            min_by("patient_name", "row_order").alias("patient_name"),
            min_by("date_of_birth", "row_order").alias("date_of_birth"),
            max_by("gender", gender_order).alias("gender"),
            F.max(gender_order).alias("gender_order"),
        )
    )


def find_new_doctors(stored: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the incoming doctors that are not stored yet, with IDs after the maximum stored ID."""
    incoming = doctor_first_occurrences(silver)
    existing = build_doctor_id_lookup(stored)
    new_doctors = join_on(
        incoming, existing, DOCTOR_FIELDS, "left_anti", nulls_match=True
    )
    max_id = get_max_id(stored, "doctor_id")
    return number_dimension_rows(
        new_doctors, "row_order", "doctor_id", after=max_id
    ).select(DOCTORS.columns)


def merge_doctors(stored: DataFrame, silver: DataFrame) -> DataFrame:
    """Append the rows from `find_new_doctors`, flagged by `is_new`. Existing IDs are preserved."""
    return stored.select(*DOCTORS.columns, lit(False).alias("is_new")).unionByName(
        find_new_doctors(stored, silver).withColumn("is_new", lit(True))
    )


def build_doctor_id_lookup(doctors: DataFrame) -> DataFrame:
    """Map each (name, specialty) pair to one ID, using the lowest if the pair has duplicates."""
    return doctors.groupBy(*DOCTOR_FIELDS).agg(F.min("doctor_id").alias("doctor_id"))


def filter_to_batch_months(batch: DataFrame, appointments: DataFrame) -> DataFrame:
    """Filter appointments to the batch's months, so scans of a stored table prune all other files.

    Undated visits count as one extra month. Only distinct months are collected to the driver, so
    the list stays small.
    """
    months = attach_visit_month(batch).select(VISIT_MONTH).distinct().collect()
    return attach_visit_month(appointments).filter(
        col(VISIT_MONTH).isin([m for (m,) in months])
    )


def find_new_visit_records(silver: DataFrame, appointments: DataFrame) -> DataFrame:
    """Return the first record of every incoming visit that is not stored yet, with `patient_id`.

    For a large batch, only records that may be duplicates or already stored are shuffled.
    """
    incoming = attach_patient_key(silver)
    visit_hash = xxhash64(*VISIT_KEY).alias("visit")
    batch_month_visits = filter_to_batch_months(silver, appointments).select(
        *VISIT_KEY, visit_hash
    )
    stored = apply_bloom_filter(batch_month_visits, incoming.select(visit_hash)).select(
        *VISIT_KEY, lit(True).alias("_stored")
    )
    duplicate_candidates, unique = split_duplicate_candidates(
        incoming, VISIT_KEY, stored
    )
    # Deduplicate and detect stored visits in one aggregation. A join would add another shuffle.
    versions = union_all([duplicate_candidates, stored])
    deduplicated = first_per_key(
        versions, VISIT_KEY, "row_order", _times_stored=count("_stored")
    )
    return unique.union(
        deduplicated.filter(col("_times_stored") == 0).select(unique.columns)
    )


def resent_visit_changes(
    silver: DataFrame, appointments: DataFrame, doctors: DataFrame
) -> DataFrame:
    """List each field in which a re-sent visit differs from the stored one, with both values.

    A Bloom filter prunes stored rows during the scan to avoid shuffling unrelated visits' notes.
    """
    compared_columns = (*DOCTOR_FIELDS, *VISIT_DETAILS)
    incoming = attach_patient_key(
        silver.filter(col("appointment_datetime").isNotNull())
    )
    resent = apply_bloom_filter(
        filter_to_batch_months(incoming, appointments), incoming.select(*VISIT_KEY)
    ).select("appointment_id", "doctor_id", *VISIT_KEY, *VISIT_DETAILS)
    stored = join_doctors(
        first_per_key(resent, VISIT_KEY, "appointment_id"), doctors, "left"
    )
    stored = stored.select(
        *VISIT_KEY, "appointment_id", struct(*compared_columns).alias("stored")
    )
    values = {
        name: {
            "stored_value": col(f"stored.{name}").cast("string"),
            "incoming_value": col(name).cast("string"),
        }
        for name in compared_columns
    }
    return (
        skew_aware_join(
            incoming, measured(stored), VISIT_KEY, "inner", spread_by="row_order"
        )
        .select("row_order", "appointment_id", unpivot_measures("column_name", values))
        .filter(~col("stored_value").eqNullSafe(col("incoming_value")))
    )
