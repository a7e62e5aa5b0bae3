"""DuckDB SQL equivalents of the standard reports."""

from visitlake.queries.fragments_sql import FOLLOW_UP_MEASURES

HEADLINE_COUNTS = """
SELECT (SELECT count(*) FROM patients) AS total_patients,
    (SELECT count(*) FROM doctors) AS total_doctors,
    (SELECT count(*) FROM appointments) AS total_appointments,
    (SELECT count(*) - count(patient_name) FROM silver_records) AS rejected_records
"""

SPECIALTY_DISTRIBUTION = """
SELECT specialty, count(*) AS doctor_count, count(*) / sum(count(*)) OVER () AS share,
    rank() OVER (ORDER BY count(*) DESC) AS position
FROM doctors GROUP BY specialty
"""

APPOINTMENTS_BY_DOCTOR = """
SELECT doctor_name, specialty, count(*) AS appointment_count,
    rank() OVER (ORDER BY count(*) DESC) AS position
FROM appointments JOIN doctors USING (doctor_id) GROUP BY doctor_name, specialty
"""

FOLLOW_UP_RATES = f"""
SELECT specialty, {FOLLOW_UP_MEASURES}
FROM appointments JOIN doctors USING (doctor_id) GROUP BY specialty
"""

FOLLOW_UP_BY_SPECIALTY = f"""
SELECT *, rank() OVER (ORDER BY follow_up_percentage DESC NULLS LAST) AS position
FROM ({FOLLOW_UP_RATES})
"""

TOP_PATIENTS_BY_VISITS = """
SELECT patient_name, count(*) AS visit_count,
    row_number() OVER (ORDER BY count(*) DESC, patient_name NULLS FIRST) AS position
FROM appointments JOIN (SELECT DISTINCT patient_id, patient_name FROM patients) USING (patient_id)
GROUP BY patient_name QUALIFY position <= 10
"""

MONTHLY_APPOINTMENTS = """
SELECT month, count(*) AS appointment_count,
    row_number() OVER (ORDER BY month NULLS FIRST) AS position
FROM (SELECT strftime(appointment_datetime, '%Y-%m') AS month FROM appointments) GROUP BY month
"""

SQL_REPORT_RUN = f"""
SELECT 'follow_up_by_specialty' AS report, specialty AS label, NULL::VARCHAR AS sub_label, position,
    total_appointments AS row_count, follow_ups, follow_up_percentage
FROM ({FOLLOW_UP_BY_SPECIALTY})
UNION ALL SELECT 'totals', 'patients', NULL, NULL, count(*), NULL, NULL FROM patients
UNION ALL SELECT 'totals', 'doctors', NULL, NULL, count(*), NULL, NULL FROM doctors
UNION ALL SELECT 'totals', 'appointments', NULL, NULL, count(*), NULL, NULL FROM appointments
UNION ALL SELECT 'specialty_distribution', specialty, NULL, position, doctor_count, NULL, NULL
FROM ({SPECIALTY_DISTRIBUTION})
UNION ALL
SELECT 'appointments_by_doctor', doctor_name, specialty, position, appointment_count, NULL, NULL
FROM ({APPOINTMENTS_BY_DOCTOR})
UNION ALL SELECT 'top_patients_by_visits', patient_name, NULL, position, visit_count, NULL, NULL
FROM ({TOP_PATIENTS_BY_VISITS})
UNION ALL SELECT 'monthly_appointments', month, NULL, position, appointment_count, NULL, NULL
FROM ({MONTHLY_APPOINTMENTS})
"""
