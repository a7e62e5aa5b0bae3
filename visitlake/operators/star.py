"""Build the patient, doctor and appointment star schema from silver records, and join its tables."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from visitlake.functions import wall_clock
from visitlake.functions.keys import MISSING_NAME, patient_key
from visitlake.operators.frames import cross_join_aggregates
from visitlake.operators.ordering import number_dimension_rows, number_rows
from visitlake.operators.skew import skew_aware_join
from visitlake.schema import (
    APPOINTMENTS,
    DOCTOR_FIELDS,
    DOCTORS,
    PATIENT_FIELDS,
    PATIENTS,
    VISIT_MONTH,
    Star,
)
from visitlake.scratch import materialize


def attach_patient_key(records: DataFrame) -> DataFrame:
    """Add `patient_id`. It is a hash of the row's name and birth date, so it needs no join."""
    key = patient_key(col("patient_name"), col("date_of_birth"))
    return records.withColumn("patient_id", key)


def attach_doctor_key(records: DataFrame, doctors: DataFrame) -> DataFrame:
    """Add `doctor_id` with a null-safe join to a table that has one row per name and specialty."""
    return skew_aware_join(
        records, doctors, DOCTOR_FIELDS, spread_by="row_order", nulls_match=True
    )


def attach_visit_month(visits: DataFrame) -> DataFrame:
    """Add the `visit_month` partition column unless it is already present."""
    if VISIT_MONTH in visits.columns:
        return visits
    return visits.withColumn(
        VISIT_MONTH, wall_clock.month_key(col("appointment_datetime"))
    )


def patient_dimension(silver: DataFrame) -> DataFrame:
    """Build the patient dimension. Gender is not part of the key, so keys may be duplicated."""
    return attach_patient_key(silver.select(*PATIENT_FIELDS).distinct()).select(
        PATIENTS.columns
    )


def doctor_first_occurrences(silver: DataFrame, *extra_aggs: Column) -> DataFrame:
    """List each distinct name and specialty with its first `row_order` and any `extra_aggs`."""
    return silver.groupBy(*DOCTOR_FIELDS).agg(
        F.min("row_order").alias("row_order"), *extra_aggs
    )


def doctor_dimension(silver: DataFrame) -> DataFrame:
    """List the distinct names and specialties, numbered from 1 in order of first appearance."""
    numbered = number_dimension_rows(
        doctor_first_occurrences(silver), "row_order", "doctor_id"
    )
    return numbered.select(DOCTORS.columns)


def appointment_facts(
    silver: DataFrame,
    doctors: DataFrame,
    *,
    after: int = 0,
    bounds: tuple[int, int] | None = None
) -> DataFrame:
    """Build one fact row per record with its foreign keys, numbered from `after` + 1 in source order.

    `bounds` holds the minimum and maximum `row_order`, if they are already known.
    """
    numbered = number_rows(
        silver, "row_order", "appointment_id", after=after, bounds=bounds
    )
    return attach_doctor_key(attach_patient_key(numbered), doctors).select(
        APPOINTMENTS.columns
    )


def build_star(silver: DataFrame) -> Star:
    """Build the star schema. Every record, even if unnamed or duplicated, becomes one appointment."""
    # Collect the `row_order` bounds for numbering appointments in the pass that builds the doctors.
    first_occurrences = doctor_first_occurrences(
        silver, F.max("row_order").alias("last")
    )
    observation = Observation()
    bound_exprs = zeroifnull(F.min("row_order")).alias("low"), zeroifnull(
        F.max("last")
    ).alias("high")
    numbered = number_dimension_rows(
        first_occurrences, "row_order", "doctor_id"
    ).observe(observation, *bound_exprs)
    doctors = materialize(numbered.select(DOCTORS.columns))
    appointments = appointment_facts(
        silver, doctors, bounds=(observation.get["low"], observation.get["high"])
    )
    return Star(patient_dimension(silver), doctors, appointments)


def summary_stats(star: Star) -> DataFrame:
    """Summarise a star schema in one row: row counts, specialties, date range and follow-up ratio."""
    visit_date = col("appointment_datetime").cast("date")
    appointment_stats = star.appointments.agg(
        count("*").alias("total_appointments"),
        _concat_with_separator(F.min(visit_date), " to ", F.max(visit_date)).alias(
            "date_range"
        ),
        _concat_with_separator(count_if("follow_up"), "/", count("*")).alias(
            "follow_up_ratio"
        ),
    )
    label = coalesce("specialty", lit(MISSING_NAME)).alias("label")
    ordered_labels = sort_array(collect_list(struct("first_id", label)))["label"]
    doctor_stats = (
        star.doctors.groupBy("specialty")
        .agg(count("*").alias("doctors"), F.min("doctor_id").alias("first_id"))
        .agg(
            zeroifnull(F.sum("doctors")).alias("total_doctors"),
            array_join(ordered_labels, "|").alias("specialties"),
        )
    )
    patient_stats = star.patients.agg(count("*").alias("total_patients"))
    return cross_join_aggregates(patient_stats, doctor_stats, appointment_stats).select(
        "total_patients",
        "total_doctors",
        "total_appointments",
        "specialties",
        "date_range",
        "follow_up_ratio",
    )


def join_doctors(
    appointments: DataFrame, doctors: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the doctor's attributes. `how="left"` keeps visits with a null or unknown doctor."""
    return skew_aware_join(
        appointments, doctors, "doctor_id", how, spread_by="appointment_id"
    )


def join_patients(
    appointments: DataFrame, patients: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the patient's attributes. Pass `patient_profiles` if keys may still be duplicated."""
    return skew_aware_join(
        appointments, patients, "patient_id", how, spread_by="appointment_id"
    )


def patient_profiles(patients: DataFrame) -> DataFrame:
    """Deduplicate patients by key, taking the earliest birth date and minimum non-null gender."""
    return patients.groupBy("patient_id").agg(
        F.min("date_of_birth").alias("date_of_birth"), F.min("gender").alias("gender")
    )


def denormalize(star: Star) -> DataFrame:
    """Join patient and doctor attributes to every appointment. Assumes valid, unique keys."""
    visits = star.appointments.select(APPOINTMENTS.columns)
    return join_doctors(
        join_patients(visits, star.patients, "left"), star.doctors, "left"
    )


def _concat_with_separator(left: Column, separator: str, right: Column) -> Column:
    return concat(left.cast("string"), lit(separator), right.cast("string"))
