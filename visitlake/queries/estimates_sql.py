"""DuckDB reference SQL that computes exact baselines for the approximate queries."""

from visitlake.queries.cleaning_sql import RAW_CELLS
from visitlake.queries.fragments_sql import present, trim_whitespace

DISTINCT_PATIENTS = """
SELECT specialty, month, count(*) AS appointment_count, count(DISTINCT patient_id) AS patients
FROM (
    SELECT *, unnest([strftime(appointment_datetime, '%Y-%m'), 'all']) AS month
    FROM appointments JOIN doctors USING (doctor_id)
    WHERE patient_id IS NOT NULL AND appointment_datetime IS NOT NULL
) GROUP BY specialty, month
"""

COLUMN_CARDINALITY = f"""
SELECT column_name, count(cell) AS present_count, count(DISTINCT cell) AS distinct_count
FROM (SELECT column_name, {present("raw_value")} AS cell FROM {RAW_CELLS}) GROUP BY column_name
"""

SORTED_VISIT_AGES = """
SELECT specialty, list(age ORDER BY age) AS ages
FROM (
    SELECT specialty, (appointment_datetime::DATE - min(date_of_birth)::DATE) / 365.25 AS age
    FROM appointments JOIN doctors USING (doctor_id) JOIN patients USING (patient_id)
    GROUP BY appointment_id, appointment_datetime, specialty
) WHERE age IS NOT NULL GROUP BY specialty
"""

REASON_COUNTS = f"""
SELECT lower({trim_whitespace("reason")}) AS folded, count(*) AS visits
FROM appointments WHERE folded <> '' GROUP BY folded
"""
