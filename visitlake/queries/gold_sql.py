"""DuckDB reference SQL for the gold queries."""

from visitlake.queries.fragments_sql import patient_key, same


def build_gold_ctes(silver_table: str) -> str:
    """Build the `gold_patients`, `gold_doctors` and `gold_appointments` CTEs."""
    return f"""
    gold_patients AS (
        SELECT DISTINCT {patient_key()} AS patient_id, patient_name, date_of_birth, gender
        FROM {silver_table}
    ),
    gold_doctors AS (
        SELECT row_number() OVER (ORDER BY min(row_order)) AS doctor_id, doctor_name, specialty
        FROM {silver_table} GROUP BY doctor_name, specialty
    ),
    gold_appointments AS (
        SELECT row_number() OVER (ORDER BY row_order) AS appointment_id,
            {patient_key()} AS patient_id, doctor_id, appointment_datetime, location, reason,
            notes, follow_up
        FROM {silver_table} AS s JOIN gold_doctors AS d ON {same("s", "d", "doctor_name", "specialty")}
    )"""


_GOLD_CTES = build_gold_ctes("silver_records")

REJECTED_RECORDS = "SELECT * FROM silver_records WHERE patient_name IS NULL"

GOLD_STAR_BUILD = f"WITH {_GOLD_CTES} SELECT * FROM gold_appointments"

GOLD_PATIENTS = f"WITH {_GOLD_CTES} SELECT * FROM gold_patients"

GOLD_DOCTORS = f"WITH {_GOLD_CTES} SELECT * FROM gold_doctors"

GOLD_SUMMARY_STATS = f"""
WITH {_GOLD_CTES},
seen AS (SELECT specialty, min(row_order) AS first_seen FROM silver_records GROUP BY specialty)
SELECT (SELECT count(*) FROM gold_patients) AS total_patients,
    (SELECT count(*) FROM gold_doctors) AS total_doctors,
    count(*) AS total_appointments,
    (SELECT coalesce(string_agg(coalesce(specialty, 'nan'), '|' ORDER BY first_seen), '') FROM seen)
        AS specialties,
    min(appointment_datetime)::DATE || ' to ' || max(appointment_datetime)::DATE AS date_range,
    count(*) FILTER (follow_up) || '/' || count(*) AS follow_up_ratio
FROM silver_records
"""

SILVER_CSV_RELOAD = """
SELECT row_order, nullif(patient_name, '') AS patient_name, date_of_birth AS patint_dob,
    nullif(gender, '') AS patient_gendr, appointment_datetime AS appointment_date_time,
    nullif(doctor_name, '') AS doctor_name, nullif(specialty, '') AS doctor_specialty,
    nullif(location, '') AS appointment_location, nullif(reason, '') AS reason_for_visit,
    nullif(notes, '') AS note, follow_up, ingestion_date, nullif(source_file, '') AS source_file
FROM silver_records
"""
