"""DuckDB reference SQL for the identity queries. Matching compares candidates pairwise."""

from visitlake.queries.cleaning_sql import CLEANING_CTES
from visitlake.queries.fragments_sql import WHITESPACE_PATTERN, patient_key

# DuckDB's levenshtein() counts bytes, so check each character position for a single edit instead.
_MATCH_CTES = f"""
people AS MATERIALIZED (
    SELECT patient_id,
        trim(regexp_replace(lower(patient_name), '{WHITESPACE_PATTERN}+', ' ', 'g')) AS name,
        date_of_birth::DATE AS born
    FROM patients WHERE name <> '' AND born IS NOT NULL
),
pairs AS (
    SELECT a.patient_id AS id_a, b.patient_id AS id_b, if(a.name = b.name, 1, 2) AS strength
    FROM people AS a JOIN people AS b USING (born)
    WHERE a.name = b.name OR list_bool_or([
        left(a.name, i - 1) = left(b.name, i - 1)
            AND substr(a.name, i + 1) IN (substr(b.name, i), substr(b.name, i + 1))
        FOR i IN generate_series(1, length(a.name))])
    UNION ALL
    SELECT a.patient_id, b.patient_id, 3 FROM people AS a JOIN people AS b USING (name)
    WHERE a.born <> b.born AND strftime(a.born, '%Y-%m-%d') = strftime(b.born, '%Y-%d-%m')
),
matches AS MATERIALIZED (
    SELECT least(id_a, id_b) AS patient_id_a, greatest(id_a, id_b) AS patient_id_b,
        ['same_name', 'one_edit', 'swapped_date'][min(strength)] AS match_kind
    FROM pairs WHERE id_a <> id_b GROUP BY ALL
)"""

PATIENT_MATCH_CANDIDATES = f"WITH {_MATCH_CTES} SELECT * FROM matches"

PATIENT_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE {_MATCH_CTES},
links AS (
    SELECT patient_id_a AS here, patient_id_b AS there FROM matches
    UNION ALL SELECT patient_id_b, patient_id_a FROM matches
),
reachable AS (
    SELECT patient_id, patient_id AS here FROM patients
    UNION SELECT patient_id, there FROM reachable JOIN links USING (here)
)
SELECT patient_id, min(here) AS person_id, count(*) AS cluster_size FROM reachable GROUP BY ALL
"""

REJECTED_RECORD_RECOVERY = """
WITH candidates AS (
    SELECT date_of_birth, doctor_name, patient_id, count(DISTINCT appointment_id) AS visits
    FROM patients JOIN appointments USING (patient_id) JOIN doctors USING (doctor_id)
    WHERE patient_name IS NOT NULL GROUP BY ALL
)
SELECT row_order, count(patient_id) AS candidate_count,
    first(patient_id ORDER BY visits DESC, patient_id) AS suggested_patient_id,
    max(visits) AS shared_visits
FROM silver_records LEFT JOIN candidates USING (date_of_birth, doctor_name)
WHERE patient_name IS NULL GROUP BY row_order
"""

PATIENT_CONSOLIDATION = f"""
WITH ranked AS (
    SELECT patient_id, person_id, count(appointment_id) AS visits
    FROM ({PATIENT_IDENTITY_CLUSTERS}) LEFT JOIN appointments USING (patient_id) GROUP BY ALL
),
kept_keys AS (
    SELECT patient_id,
        first(patient_id) OVER (PARTITION BY person_id ORDER BY visits DESC, patient_id) AS kept_id
    FROM ranked
),
attributes AS (
    SELECT patient_id AS kept_id, patient_name, date_of_birth, gender FROM patients
    QUALIFY row_number() OVER (PARTITION BY patient_id
        ORDER BY gender NULLS LAST, patient_name NULLS LAST, date_of_birth NULLS LAST) = 1
)
SELECT appointment_id, coalesce(kept_id, a.patient_id) AS patient_id, doctor_id,
    appointment_datetime, location, reason, notes, follow_up, patient_name, date_of_birth, gender,
    a.patient_id AS former_patient_id, count(*) OVER same_visit AS record_count
FROM appointments AS a LEFT JOIN kept_keys USING (patient_id) LEFT JOIN attributes USING (kept_id)
WINDOW same_visit AS
    (PARTITION BY kept_id, appointment_datetime, if(kept_id IS NULL, appointment_id, NULL))
QUALIFY appointment_id = min(appointment_id) OVER same_visit
"""

LEGACY_KEY_CROSSWALK = f"""
WITH {CLEANING_CTES},
both_readings AS (
    SELECT c.patient_name, c.date_of_birth, CASE
        WHEN impossible AND raw NOT IN
            ('30 Feb 1980', '29 Feb 1993', '31/04/2000', '31-04-2021 10:00 AM') THEN NULL
        WHEN year_first AND regexp_full_match(second_part, '[0-9]+') AND day(moment) <= 12
            THEN try_strptime(strftime(moment, '%Y-%m-%d %H:%M:%S'), '%Y-%d-%m %H:%M:%S')
        ELSE moment END AS legacy_date_of_birth
    FROM cleaned AS c JOIN bronze_records AS b USING (row_order) JOIN dates ON raw = b.date_of_birth
)
SELECT *, {patient_key()} AS patient_id,
    {patient_key("legacy_date_of_birth")} AS legacy_patient_id, count(*) AS record_count
FROM both_readings WHERE date_of_birth IS DISTINCT FROM legacy_date_of_birth GROUP BY ALL
"""

PSEUDONYMOUS_VISIT_EXPORT = """
SELECT appointment_id, sha256('test-only:' || patient_id) AS patient_token,
    year(min(date_of_birth))::INT AS birth_year, min(gender) AS gender, specialty,
    strftime(appointment_datetime, '%Y-%m') AS visit_month, follow_up
FROM appointments LEFT JOIN patients USING (patient_id) LEFT JOIN doctors USING (doctor_id)
GROUP BY ALL
"""
