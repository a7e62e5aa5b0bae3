"""DuckDB SQL reference implementations of the analytics queries. Several use brute force."""

from visitlake.queries.fragments_sql import same, trim_whitespace

WEEKLY_GROWTH_TREND = f"""
WITH visits AS (
    SELECT appointment_id, specialty, date_trunc('week', appointment_datetime)::DATE AS week_start
    FROM appointments JOIN doctors USING (doctor_id) WHERE appointment_datetime IS NOT NULL
),
grid AS (
    SELECT specialty, unnest((
        SELECT generate_series(min(week_start), max(week_start), INTERVAL 7 DAY) FROM visits
    ))::DATE AS week_start
    FROM (SELECT DISTINCT specialty FROM visits)
),
counts AS (
    SELECT g.specialty, g.week_start, count(appointment_id) AS appointment_count
    FROM grid AS g LEFT JOIN visits AS v ON {same("g", "v", "specialty", "week_start")} GROUP BY ALL
)
SELECT specialty, week_start, isoyear(week_start)::INT AS iso_year,
    week(week_start)::INT AS iso_week, appointment_count,
    appointment_count - lag(appointment_count) OVER series AS weekly_change,
    avg(appointment_count) OVER (series ROWS 3 PRECEDING) AS moving_average
FROM counts WINDOW series AS (PARTITION BY specialty ORDER BY week_start)
"""

TOP_REASONS_BY_SPECIALTY = f"""
SELECT specialty,
    row_number() OVER (PARTITION BY specialty ORDER BY count(*) DESC, reason) AS position,
    reason, count(*) AS appointment_count,
    count(*) / sum(count(*)) OVER (PARTITION BY specialty) AS share
FROM (SELECT specialty, lower({trim_whitespace("reason")}) AS reason
    FROM appointments JOIN doctors USING (doctor_id))
WHERE reason <> '' GROUP BY specialty, reason QUALIFY position <= 5
"""

FOLLOW_UP_BY_DEMOGRAPHICS = """
WITH people AS (
    SELECT patient_id, min(date_of_birth) AS born, min(gender) AS gender FROM patients GROUP BY ALL
),
visits AS (
    SELECT *, (floor((year(appointment_datetime) - year(born)) / 10) * 10)::INT AS age_from
    FROM appointments JOIN people USING (patient_id) JOIN doctors USING (doctor_id)
)
SELECT grouping(specialty, gender, age_from)::INT AS rolled_up, specialty, gender, age_from,
    count(*) AS total_appointments, count(follow_up) AS flagged,
    count(*) FILTER (follow_up) AS follow_ups, avg(follow_up::INT) AS follow_up_rate
FROM visits GROUP BY CUBE (specialty, gender, age_from) HAVING count(*) > 0
"""

FOLLOW_UP_RETURN_RATES = """
WITH due AS (
    SELECT specialty, (
        SELECT min(epoch_us(later.appointment_datetime)) FROM appointments AS later
        WHERE later.patient_id = a.patient_id
            AND later.appointment_datetime > a.appointment_datetime
            AND later.appointment_datetime <= a.appointment_datetime + INTERVAL 720 HOUR
    ) - epoch_us(appointment_datetime) AS gap
    FROM appointments AS a JOIN doctors USING (doctor_id)
    WHERE follow_up AND patient_id IS NOT NULL AND appointment_datetime IS NOT NULL
)
SELECT specialty, count(*) AS due_visits, count(gap) AS returned_visits,
    count(gap) / count(*) AS return_rate, avg(gap) / 86400e6 AS mean_days_to_return
FROM due GROUP BY specialty
"""

PATIENT_VISIT_HISTORY = """
WITH visits AS (
    SELECT *, count(doctor_id) OVER (PARTITION BY patient_id, doctor_id) AS with_this_doctor,
        appointment_datetime::DATE - lag(appointment_datetime::DATE)
            OVER (PARTITION BY patient_id ORDER BY appointment_datetime) AS gap
    FROM appointments WHERE patient_id IS NOT NULL
)
SELECT patient_id, count(*) AS visit_count, count(DISTINCT doctor_id) AS doctor_count,
    first(doctor_id ORDER BY with_this_doctor DESC, doctor_id) AS usual_doctor_id,
    min(appointment_datetime) AS first_visit, max(appointment_datetime) AS last_visit,
    max(gap)::INT AS longest_gap_days,
    coalesce(last(follow_up ORDER BY appointment_datetime, appointment_id)
        FILTER (appointment_datetime IS NOT NULL), false) AS follow_up_open
FROM visits GROUP BY patient_id
"""

PATIENT_COHORT_RETENTION = """
WITH visits AS (
    SELECT patient_id, appointment_datetime,
        date_trunc('month', min(appointment_datetime) OVER (PARTITION BY patient_id)) AS cohort
    FROM appointments WHERE patient_id IS NOT NULL AND appointment_datetime IS NOT NULL
),
sizes AS (SELECT cohort, count(DISTINCT patient_id) AS cohort_size FROM visits GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
    date_diff('month', cohort, appointment_datetime)::INT AS months_since,
    count(DISTINCT patient_id) AS active_patients, cohort_size,
    count(DISTINCT patient_id) / cohort_size AS retention
FROM visits JOIN sizes USING (cohort) GROUP BY cohort_month, months_since, cohort_size
"""

DOCTOR_HANDOVERS = """
SELECT doctor_id AS from_doctor_id, to_doctor_id, count(*) AS handovers
FROM (
    SELECT doctor_id, follow_up, lead(doctor_id)
        OVER (PARTITION BY patient_id ORDER BY appointment_datetime, appointment_id) AS to_doctor_id
    FROM appointments JOIN doctors USING (doctor_id)
    WHERE patient_id IS NOT NULL AND appointment_datetime IS NOT NULL
) WHERE follow_up AND doctor_id <> to_doctor_id GROUP BY ALL
"""

_RANK_ITERATION_CTES = ", ".join(f"""scores_{step + 1} AS MATERIALIZED (
        SELECT doctor_id, handovers_in, handovers_out, n,
            0.15 / n + 0.85 * (coalesce(inflow, 0) + coalesce(
                sum(score) FILTER (handovers_out = 0) OVER (), 0) / n) AS score
        FROM scores_{step} LEFT JOIN (
            SELECT to_doctor_id AS doctor_id, sum(score * handovers / handovers_out) AS inflow
            FROM edges JOIN scores_{step} ON doctor_id = from_doctor_id GROUP BY to_doctor_id
        ) USING (doctor_id)
    )""" for step in range(20))

DOCTOR_HANDOVER_RANK = f"""
WITH edges AS MATERIALIZED ({DOCTOR_HANDOVERS}),
scores_0 AS MATERIALIZED (
    SELECT doctor_id, count(*) OVER () AS n, 1 / count(*) OVER () AS score,
        (SELECT coalesce(sum(handovers), 0)::BIGINT FROM edges WHERE to_doctor_id = doctor_id)
            AS handovers_in,
        (SELECT coalesce(sum(handovers), 0)::BIGINT FROM edges WHERE from_doctor_id = doctor_id)
            AS handovers_out
    FROM doctors
), {_RANK_ITERATION_CTES}
SELECT doctor_id, handovers_in, handovers_out, score FROM scores_20
"""

_BOOKINGS_CTE = """
bookings AS (
    SELECT appointment_id, doctor_id, duration_minutes, appointment_datetime AS start_time,
        appointment_datetime + to_minutes(duration_minutes) AS end_time
    FROM appointments
    WHERE doctor_id IS NOT NULL AND appointment_datetime IS NOT NULL AND duration_minutes > 0
)"""

DOUBLE_BOOKINGS = f"""
WITH {_BOOKINGS_CTE}
SELECT a.appointment_id, a.doctor_id, a.start_time, a.end_time, count(*) AS overlap_count
FROM bookings AS a JOIN bookings AS b ON a.doctor_id = b.doctor_id
    AND a.appointment_id <> b.appointment_id
    AND a.start_time < b.end_time AND b.start_time < a.end_time
GROUP BY ALL
"""

DOCTOR_DAILY_UTILIZATION = f"""
WITH {_BOOKINGS_CTE},
covered AS (SELECT *, unnest(range(duration_minutes)) AS elapsed FROM bookings),
per_minute AS (
    SELECT doctor_id, start_time::DATE AS visit_date,
        date_trunc('minute', start_time) + to_minutes(elapsed) AS covered_minute,
        count(*) AS running, count(*) FILTER (elapsed = 0) AS starting
    FROM covered GROUP BY ALL
)
SELECT doctor_id, visit_date, sum(starting)::BIGINT AS appointment_count,
    sum(running)::BIGINT AS booked_minutes, count(*) AS busy_minutes,
    max(running) AS peak_concurrent
FROM per_minute GROUP BY ALL
"""
