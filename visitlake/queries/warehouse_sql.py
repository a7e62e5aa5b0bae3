"""DuckDB SQL equivalents of the warehouse queries."""

from visitlake.queries.cleaning_sql import build_cleaning_ctes
from visitlake.queries.fragments_sql import APPOINTMENT_COLUMNS
from visitlake.queries.gold_sql import build_gold_ctes
from visitlake.queries.ingestion_sql import INGEST_STEPS

_PATIENT_EXCEEDS_LENGTH = (
    "(length(patient_id) > 32 OR length(patient_name) > 100 OR length(gender) > 10)"
)
_DOCTOR_EXCEEDS_LENGTH = "(length(doctor_name) > 100 OR length(specialty) > 50)"
_VISIT_EXCEEDS_LENGTH = """(length(patient_id) > 32 OR length(location) > 200 OR length(reason) > 200
    OR length(notes) > 500)"""


def validation_steps(prefix: str) -> str:
    """Build `checked_*` (adds `problem`) and `loaded_*` CTEs for each `<prefix><table>`."""
    return f"""
    checked_patients AS (
        SELECT *, CASE WHEN {_PATIENT_EXCEEDS_LENGTH} THEN 'too_long'
            WHEN row_number() OVER (PARTITION BY patient_id, {_PATIENT_EXCEEDS_LENGTH} IS TRUE
                ORDER BY gender NULLS LAST, patient_name NULLS LAST, date_of_birth NULLS LAST) > 1
            THEN 'repeated_key' END AS problem
        FROM {prefix}patients
    ),
    loaded_patients AS (SELECT * EXCLUDE problem FROM checked_patients WHERE problem IS NULL),
    checked_doctors AS (
        SELECT *, CASE WHEN {_DOCTOR_EXCEEDS_LENGTH} THEN 'too_long' END AS problem FROM {prefix}doctors
    ),
    loaded_doctors AS (SELECT * EXCLUDE problem FROM checked_doctors WHERE problem IS NULL),
    checked_appointments AS (
        SELECT {APPOINTMENT_COLUMNS}, CASE WHEN {_VISIT_EXCEEDS_LENGTH} THEN 'too_long'
            WHEN {_orphan_predicate("patient_id", "loaded_patients")} THEN 'unknown_patient_id'
            WHEN {_orphan_predicate("doctor_id", "loaded_doctors")} THEN 'unknown_doctor_id' END AS problem
        FROM {prefix}appointments
    ),
    loaded_appointments AS (
        SELECT * EXCLUDE problem FROM checked_appointments WHERE problem IS NULL
    )"""


def _orphan_predicate(key: str, parent_table: str) -> str:
    return f"({key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {parent_table}))"


_VALIDATION_STEPS = validation_steps("")

LOAD_STEPS = f"""{INGEST_STEPS}, {build_cleaning_ctes("bronze")}, {build_gold_ctes("silver")},
    {validation_steps("gold_")}"""

_SELECT_LOADED_STAR = """
SELECT a.*, patient_name, date_of_birth, gender, doctor_name, specialty
FROM loaded_appointments AS a
LEFT JOIN loaded_patients USING (patient_id) LEFT JOIN loaded_doctors USING (doctor_id)
"""

ETL_FULL_RUN = f"WITH {LOAD_STEPS} {_SELECT_LOADED_STAR}"

FEED_LINE_LINEAGE = f"""
WITH {LOAD_STEPS},
numbered AS (
    SELECT row_order AS kept_row_order, row_number() OVER (ORDER BY row_order) AS appointment_id
    FROM silver
)
SELECT g.source_file, line_no,
    CASE WHEN status IN ('header', 'blank') THEN status WHEN row_order IS NULL THEN 'malformed'
        WHEN row_order <> kept_row_order THEN 'duplicate'
        WHEN appointment_id IN (SELECT appointment_id FROM loaded_appointments) THEN 'loaded'
        ELSE 'set_aside' END AS outcome,
    appointment_id, (row_order = kept_row_order AND c.patient_name IS NULL) IS TRUE AS rejected
FROM graded AS g LEFT JOIN bronze USING (source_file, line_no)
LEFT JOIN cleaned AS c USING (row_order) LEFT JOIN numbered USING (kept_row_order)
"""

WAREHOUSE_FULL_REFRESH = f"WITH {_VALIDATION_STEPS} {_SELECT_LOADED_STAR}"

DATABASE_FULL_REFRESH = f"WITH {_VALIDATION_STEPS} SELECT * FROM loaded_appointments"

WAREHOUSE_QUARANTINE_COUNTS = f"""
WITH {_VALIDATION_STEPS}
SELECT *, count(*) AS row_count FROM (
    SELECT 'patients' AS table_name, patient_id AS key_value, problem FROM checked_patients
    UNION ALL SELECT 'doctors', doctor_id::VARCHAR, problem FROM checked_doctors
    UNION ALL SELECT 'appointments', appointment_id::VARCHAR, problem FROM checked_appointments
) WHERE problem IS NOT NULL GROUP BY ALL
"""

WAREHOUSE_LOAD_VALIDATION = f"""
WITH {_VALIDATION_STEPS},
marked AS (
    SELECT 'patients' AS table_name,
        {_PATIENT_EXCEEDS_LENGTH} OR count(*) OVER (PARTITION BY patient_id) > 1 AS bad FROM patients
    UNION ALL SELECT 'doctors',
        {_DOCTOR_EXCEEDS_LENGTH} OR count(*) OVER (PARTITION BY doctor_id) > 1 FROM doctors
    UNION ALL SELECT 'appointments',
        {_VISIT_EXCEEDS_LENGTH} OR count(*) OVER (PARTITION BY appointment_id) > 1
        OR {_orphan_predicate("patient_id", "patients")} OR {_orphan_predicate("doctor_id", "doctors")}
    FROM appointments
),
kept AS (
    SELECT 'patients' AS table_name, count(*) AS kept_rows FROM loaded_patients
    UNION ALL SELECT 'doctors', count(*) FROM loaded_doctors
    UNION ALL SELECT 'appointments', count(*) FROM loaded_appointments
),
totals AS (
    SELECT table_name, kept_rows, count(marked.table_name) AS all_rows,
        count(*) FILTER (bad) AS bad_rows, sum(count(*) FILTER (bad)) OVER () = 0 AS flawless
    FROM kept LEFT JOIN marked USING (table_name) GROUP BY table_name, kept_rows
)
SELECT 1 AS attempt, table_name, kept_rows AS offered_rows, 0::BIGINT AS bad_rows,
    true AS published, kept_rows AS rows_after FROM totals
UNION ALL
SELECT 2, table_name, all_rows, bad_rows, flawless, if(flawless, all_rows, kept_rows) FROM totals
"""

PRIMARY_KEY_VIOLATIONS = """
SELECT *, count(*) AS row_count FROM (
    SELECT 'patients' AS table_name, patient_id AS key_value FROM patients
    UNION ALL SELECT 'doctors', doctor_id::VARCHAR FROM doctors
    UNION ALL SELECT 'appointments', appointment_id::VARCHAR FROM appointments
) GROUP BY table_name, key_value HAVING count(*) > 1 OR key_value IS NULL
"""

FOREIGN_KEY_VIOLATIONS = f"""
SELECT appointment_id, 'patient_id' AS key_column, patient_id AS key_value
FROM appointments WHERE {_orphan_predicate("patient_id", "patients")}
UNION ALL
SELECT appointment_id, 'doctor_id', doctor_id::VARCHAR
FROM appointments WHERE {_orphan_predicate("doctor_id", "doctors")}
"""

LENGTH_VIOLATIONS = """
WITH limits(table_name, column_name, max_length) AS (VALUES
    ('patients', 'patient_id', 32), ('patients', 'patient_name', 100), ('patients', 'gender', 10),
    ('doctors', 'doctor_name', 100), ('doctors', 'specialty', 50),
    ('appointments', 'patient_id', 32), ('appointments', 'location', 200),
    ('appointments', 'reason', 200), ('appointments', 'notes', 500)
),
cells AS (
    SELECT 'patients' AS table_name, column_name, cell
    FROM patients UNPIVOT (cell FOR column_name IN (patient_id, patient_name, gender))
    UNION ALL SELECT 'doctors', column_name, cell
    FROM doctors UNPIVOT (cell FOR column_name IN (doctor_name, specialty))
    UNION ALL SELECT 'appointments', column_name, cell
    FROM appointments UNPIVOT (cell FOR column_name IN (patient_id, location, reason, notes))
)
SELECT table_name, column_name, max_length,
    count(*) FILTER (length(cell) > max_length) AS violation_count,
    max(length(cell))::INT AS longest
FROM limits LEFT JOIN cells USING (table_name, column_name) GROUP BY ALL
"""
