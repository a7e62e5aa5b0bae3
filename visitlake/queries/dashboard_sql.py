"""DuckDB reference SQL for the dashboard queries."""

from visitlake.queries.fragments_sql import APPOINTMENT_COLUMNS
from visitlake.queries.reports_sql import HEADLINE_COUNTS

_DATED_CTE = f"""
dated AS (
    SELECT {APPOINTMENT_COLUMNS}, doctor_name, specialty,
        dayname(appointment_datetime) AS day_of_week, hour(appointment_datetime)::INT AS hour,
        week(appointment_datetime)::INT AS week, strftime(appointment_datetime, '%Y-%m') AS month
    FROM appointments LEFT JOIN doctors USING (doctor_id) WHERE appointment_datetime IS NOT NULL
)"""

_PERIOD_FILTER = (
    "appointment_datetime BETWEEN TIMESTAMP '2020-07-01' AND TIMESTAMP '2023-06-01'"
)

_FIRST_DOCTOR_FILTER = """doctor_name = (
    SELECT doctor_name FROM doctors WHERE doctor_name IS NOT NULL ORDER BY doctor_id LIMIT 1)"""

DOCTOR_NAMES = """
SELECT doctor_name, row_number() OVER (ORDER BY min(doctor_id)) AS position
FROM doctors GROUP BY doctor_name
"""

APPOINTMENT_DATE_BOUNDS = """
SELECT min(appointment_datetime) AS first_appointment, max(appointment_datetime) AS last_appointment
FROM appointments
"""

REPORTING_VIEW = f"WITH {_DATED_CTE} SELECT * FROM dated WHERE {_PERIOD_FILTER}"

APPOINTMENT_TIMELINE = f"""
SELECT appointment_id, doctor_name, specialty, appointment_datetime AS start_time,
    appointment_datetime + to_minutes(duration_minutes) AS end_time
FROM appointments JOIN doctors USING (doctor_id)
WHERE appointment_datetime IS NOT NULL AND {_FIRST_DOCTOR_FILTER}
"""

PATIENT_AGE = "SELECT *, (2023 - year(date_of_birth))::INT AS age FROM patients"

AGE_HISTOGRAM = """
SELECT age_from, age_from + 4 AS age_to, count(*) AS patient_count
FROM (SELECT (floor((2023 - year(date_of_birth)) / 5) * 5)::INT AS age_from FROM patients)
WHERE age_from IS NOT NULL GROUP BY age_from
"""

GENDER_DISTRIBUTION = """
SELECT gender, count(*) AS patient_count, count(*) / sum(count(*)) OVER () AS share
FROM patients GROUP BY gender
"""

LOAD_BY_WEEKDAY_HOUR = f"""
WITH {_DATED_CTE} SELECT day_of_week, hour, count(*) AS appointment_count FROM dated GROUP BY ALL
"""

_HOUR_COLUMNS = ", ".join(
    f"count(*) FILTER (hour = {hour}) AS h{hour:02}" for hour in range(24)
)

LOAD_HEATMAP = f"WITH {_DATED_CTE} SELECT day_of_week, {_HOUR_COLUMNS} FROM dated GROUP BY day_of_week"

DOCTOR_WORKLOAD = f"""
WITH {_DATED_CTE}
SELECT doctor_name, count(*) AS total_appointments FROM dated
WHERE doctor_name IS NOT NULL GROUP BY doctor_name
"""

WEEKLY_APPOINTMENTS = f"""
WITH {_DATED_CTE} SELECT week, count(*) AS appointments FROM dated GROUP BY week
"""

DASHBOARD_FILTER_CUBE = f"""
WITH {_DATED_CTE}
SELECT false AS all_doctors, doctor_name, appointment_datetime::DATE AS visit_date, hour,
    count(*) AS appointment_count
FROM dated WHERE doctor_name IS NOT NULL GROUP BY ALL
UNION ALL SELECT true, NULL, appointment_datetime::DATE, hour, count(*) FROM dated GROUP BY ALL
"""

DASHBOARD_REFRESH = f"""
WITH {_DATED_CTE},
chosen AS (SELECT * FROM dated WHERE {_PERIOD_FILTER} AND {_FIRST_DOCTOR_FILTER}),
grid AS (
    SELECT day_of_week, unnest((SELECT list(DISTINCT hour) FROM chosen)) AS hour
    FROM (SELECT DISTINCT day_of_week FROM chosen)
)
SELECT 'heatmap' AS panel, day_of_week AS label, hour::VARCHAR AS sub_label,
    count(appointment_id) AS value
FROM grid LEFT JOIN chosen USING (day_of_week, hour) GROUP BY ALL
UNION ALL SELECT 'kpi', metric, NULL, figure
FROM (UNPIVOT ({HEADLINE_COUNTS}) ON COLUMNS(*) INTO NAME metric VALUE figure)
UNION ALL SELECT 'age', age_from::VARCHAR, NULL, patient_count FROM ({AGE_HISTOGRAM})
UNION ALL SELECT 'gender', gender, NULL, count(*) FROM patients GROUP BY gender
UNION ALL SELECT 'specialty', specialty, NULL, count(*) FROM doctors GROUP BY specialty
UNION ALL SELECT 'workload', doctor_name, NULL, count(*) FROM chosen GROUP BY doctor_name
UNION ALL SELECT 'weekly', week::VARCHAR, NULL, count(*) FROM chosen GROUP BY week
"""
