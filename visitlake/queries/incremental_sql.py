"""DuckDB reference SQL for the incremental queries."""

from visitlake.queries.fragments_sql import APPOINTMENT_COLUMNS, patient_key, same

_INCOMING = f"incoming AS (SELECT *, {patient_key()} AS patient_id FROM silver_records)"

_MERGED_DOCTORS = f"""
merged_doctors AS (
    SELECT doctor_id, doctor_name, specialty, false AS is_new FROM doctors
    UNION ALL
    SELECT (SELECT coalesce(max(doctor_id), 0) FROM doctors)
        + row_number() OVER (ORDER BY min(row_order)), doctor_name, specialty, true
    FROM silver_records AS s ANTI JOIN doctors AS d ON {same("s", "d", "doctor_name", "specialty")}
    GROUP BY doctor_name, specialty
)"""

_MERGED_APPOINTMENTS = f"""
{_INCOMING}, {_MERGED_DOCTORS},
unseen AS (
    SELECT * FROM incoming AS i
    ANTI JOIN appointments AS a ON {same("i", "a", "patient_id", "appointment_datetime")}
    QUALIFY row_order = min(row_order) OVER (PARTITION BY patient_id, appointment_datetime)
),
merged_appointments AS (
    SELECT {APPOINTMENT_COLUMNS}, false AS is_new FROM appointments
    UNION ALL
    SELECT (SELECT coalesce(max(appointment_id), 0) FROM appointments)
            + row_number() OVER (ORDER BY row_order),
        patient_id,
        (SELECT min(doctor_id) FROM merged_doctors AS d
            WHERE {same("u", "d", "doctor_name", "specialty")}),
        appointment_datetime, location, reason, notes, follow_up, true
    FROM unseen AS u
)"""

MERGE_PATIENTS = f"""
WITH {_INCOMING},
candidates AS (
    SELECT patient_id, patient_name, date_of_birth, gender AS stored_gender, true AS is_stored,
        0 AS row_order FROM patients
    UNION ALL SELECT patient_id, patient_name, date_of_birth, NULL, false, row_order FROM incoming
),
chosen AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY is_stored DESC, row_order,
        stored_gender NULLS LAST, patient_name NULLS LAST, date_of_birth NULLS LAST) = 1
),
latest AS (
    SELECT patient_id, arg_max(gender, row_order) AS latest_gender
    FROM incoming WHERE gender IS NOT NULL GROUP BY patient_id
)
SELECT patient_id, patient_name, date_of_birth, coalesce(latest_gender, stored_gender) AS gender,
    CASE WHEN NOT is_stored THEN 'inserted'
        WHEN gender IS DISTINCT FROM stored_gender THEN 'updated' ELSE 'unchanged' END AS action
FROM chosen LEFT JOIN latest USING (patient_id)
"""

MERGE_DOCTORS = f"WITH {_MERGED_DOCTORS} SELECT * FROM merged_doctors"

INCREMENTAL_WAREHOUSE_LOAD = (
    f"WITH {_MERGED_APPOINTMENTS} SELECT * FROM merged_appointments"
)

MONTHLY_REPORT_INCREMENTAL = f"""
WITH {_MERGED_APPOINTMENTS}
SELECT strftime(appointment_datetime, '%Y-%m') AS month,
    count(*) FILTER (NOT is_new) AS count_before, count(*) FILTER (is_new) AS added,
    count(*) AS count_after
FROM merged_appointments GROUP BY ALL
"""

RESENT_VISIT_CHANGES = f"""
WITH {_INCOMING},
first_stored AS (
    SELECT * FROM appointments LEFT JOIN doctors USING (doctor_id)
    QUALIFY appointment_id
        = min(appointment_id) OVER (PARTITION BY patient_id, appointment_datetime)
),
compared AS (
    SELECT row_order, appointment_id,
        unnest(['doctor_name', 'specialty', 'location', 'reason', 'notes', 'follow_up'])
            AS column_name,
        unnest([s.doctor_name, s.specialty, s.location, s.reason, s.notes, s.follow_up::VARCHAR])
            AS stored_value,
        unnest([i.doctor_name, i.specialty, i.location, i.reason, i.notes, i.follow_up::VARCHAR])
            AS incoming_value
    FROM incoming AS i JOIN first_stored AS s USING (patient_id, appointment_datetime)
)
SELECT * FROM compared WHERE stored_value IS DISTINCT FROM incoming_value
"""

LATE_ARRIVAL_PROFILE = """
SELECT strftime(ingestion_date, '%Y-%m') AS ingestion_month, count(*) AS record_count,
    count(*) - count(days) AS undated, count(*) FILTER (days < 0) AS booked_ahead,
    count(*) FILTER (days BETWEEN 0 AND 7) AS within_week,
    count(*) FILTER (days BETWEEN 8 AND 30) AS within_month,
    count(*) FILTER (days > 30) AS later, max(days)::INT AS max_lag_days
FROM (SELECT *, ingestion_date::DATE - appointment_datetime::DATE AS days FROM silver_records)
GROUP BY ALL
"""
