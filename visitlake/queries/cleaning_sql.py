"""DuckDB reference SQL for the cleaning queries."""

from visitlake.queries.fragments_sql import (
    NULL_TOKENS_SQL,
    RECORD_COLUMNS,
    present,
    parse_dates_sql,
    trim_whitespace,
)
from visitlake.schema import RECORD_FIELDS, RECORD_KEY, TEXT_FIELDS


def build_cleaning_ctes(bronze_table: str) -> str:
    """Build the `dates`, `cleaned` and `silver` CTEs.

    `cleaned` holds every record; `kept_row_order` identifies the row that deduplication keeps
    for its visit.
    """
    raw_dates_query = (
        f"SELECT unnest([date_of_birth, appointment_datetime]) FROM {bronze_table}"
    )
    text_exprs = ", ".join(
        f"{present(trim_whitespace(f'b.{name}'))} AS {name}" for name in TEXT_FIELDS
    )
    return f"""
    dates AS MATERIALIZED ({parse_dates_sql(raw_dates_query)}),
    cleaned AS MATERIALIZED (
        SELECT row_order, ingestion_date, source_file, {text_exprs},
            born.moment AS date_of_birth, visit.moment AS appointment_datetime,
            CASE WHEN gender IN ('M', 'm', 'Male') THEN 'Male'
                WHEN gender IN ('F', 'f', 'Female') THEN 'Female' END AS gender,
            CASE WHEN lower(follow_up) IN ('yes', 'true') THEN true
                WHEN lower(follow_up) IN ('no', 'false') THEN false END AS follow_up,
            min(row_order) OVER (
                PARTITION BY CASE WHEN b.patient_name NOT IN {NULL_TOKENS_SQL}
                    THEN {trim_whitespace("b.patient_name")} END, born.moment, visit.moment
            ) AS kept_row_order
        FROM {bronze_table} AS b
        LEFT JOIN dates AS born ON born.raw = b.date_of_birth
        LEFT JOIN dates AS visit ON visit.raw = b.appointment_datetime
    ),
    silver AS (
        SELECT row_order, {RECORD_COLUMNS}, ingestion_date, source_file
        FROM cleaned WHERE row_order = kept_row_order
    )"""


CLEANING_CTES = build_cleaning_ctes("bronze_records")

RAW_CELLS = f"""(SELECT * FROM bronze_records
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN ({RECORD_COLUMNS})))"""

SILVER_CLEAN = f"WITH {CLEANING_CTES} SELECT * FROM silver"

PARSE_MIXED_DATETIMES = f"""
WITH {CLEANING_CTES} SELECT row_order, date_of_birth, appointment_datetime FROM cleaned
"""

STANDARDIZE_FIELDS = f"""
WITH {CLEANING_CTES}
SELECT row_order, patient_name, gender, doctor_name, specialty, location, reason, notes, follow_up
FROM cleaned
"""

NULL_PROFILE = f"""
SELECT column_name, count(*) - count({present("raw_value")}) AS missing_count,
    count(*) AS total_rows
FROM {RAW_CELLS} GROUP BY column_name HAVING missing_count > 0
"""

UNREADABLE_VALUES = f"""
WITH {CLEANING_CTES}
SELECT column_name, raw_value, count(*) AS record_count, min(row_order) AS first_row_order
FROM {RAW_CELLS} JOIN cleaned USING (row_order)
WHERE raw_value NOT IN {NULL_TOKENS_SQL} AND CASE column_name
    WHEN 'date_of_birth' THEN date_of_birth IS NULL AND lower(raw_value) <> 'unknown'
    WHEN 'appointment_datetime' THEN appointment_datetime IS NULL AND lower(raw_value) <> 'unknown'
    WHEN 'gender' THEN gender IS NULL
    WHEN 'follow_up' THEN follow_up IS NULL END
GROUP BY ALL
"""

REPAIRED_DATES = f"""
WITH {CLEANING_CTES}
SELECT column_name, raw_value, moment AS repaired, count(*) AS record_count
FROM {RAW_CELLS} JOIN dates ON raw = raw_value
WHERE impossible AND column_name IN ('date_of_birth', 'appointment_datetime')
GROUP BY ALL
"""

DATE_ORDER_BY_FILE = f"""
WITH {CLEANING_CTES},
numeric_dates AS (
    SELECT raw, try_cast(first_part AS INT) AS a, try_cast(second_part AS INT) AS b
    FROM dates WHERE all_numeric AND NOT year_first
)
SELECT source_file,
    count(*) FILTER (a > 12) AS day_first,
    count(*) FILTER (b > 12) AS month_first,
    count(*) FILTER (a <= 12 AND b <= 12 AND a <> b) AS ambiguous,
    month_first > day_first AS likely_month_first
FROM (SELECT source_file, unnest([date_of_birth, appointment_datetime]) AS raw FROM bronze_records)
LEFT JOIN numeric_dates USING (raw)
GROUP BY source_file
"""


def _parse_month_first(alias: str) -> str:
    swapped_expr = f"try_strptime(strftime({alias}.moment, '%Y-%m-%d %H:%M:%S'), '%Y-%d-%m %H:%M:%S')"
    return f"""if(likely_month_first AND {alias}.all_numeric AND NOT {alias}.year_first
        AND day({alias}.moment) <= 12, {swapped_expr}, {alias}.moment)"""


MONTH_FIRST_BACKFILL = f"""
WITH {CLEANING_CTES},
reread AS (
    SELECT row_order, b.source_file, c.patient_name, row_order = kept_row_order AS was_kept,
        {_parse_month_first("born")} AS new_birth, {_parse_month_first("visit")} AS new_visit,
        new_birth IS DISTINCT FROM born.moment OR new_visit IS DISTINCT FROM visit.moment AS moved,
        if(b.patient_name NOT IN {NULL_TOKENS_SQL}, {trim_whitespace("b.patient_name")}, NULL) AS entered
    FROM bronze_records AS b JOIN ({DATE_ORDER_BY_FILE}) USING (source_file)
    JOIN cleaned AS c USING (row_order)
    LEFT JOIN dates AS born ON born.raw = b.date_of_birth
    LEFT JOIN dates AS visit ON visit.raw = b.appointment_datetime
)
SELECT row_order, source_file, patient_name, new_birth AS date_of_birth,
    new_visit AS appointment_datetime,
    CASE WHEN NOT is_kept THEN 'removed' WHEN NOT was_kept THEN 'restored'
        WHEN moved THEN 'redated' ELSE 'unchanged' END AS change
FROM (SELECT *, row_order = min(row_order) OVER (PARTITION BY entered, new_birth, new_visit)
    AS is_kept FROM reread)
WHERE was_kept OR is_kept
"""

_FIELD_DIFF_EXPRS = ", ".join(
    f"CASE WHEN dropped.{name} IS DISTINCT FROM kept.{name} THEN '{name}' END"
    for name in RECORD_FIELDS
    if name not in RECORD_KEY
)

DUPLICATE_AUDIT = f"""
WITH {CLEANING_CTES}
SELECT dropped.row_order, dropped.source_file, kept.row_order AS kept_row_order,
    kept.source_file AS kept_source_file, concat_ws(',', {_FIELD_DIFF_EXPRS}) AS differing_columns
FROM cleaned AS dropped JOIN silver AS kept ON kept.row_order = dropped.kept_row_order
WHERE dropped.row_order <> kept.row_order
"""

FILE_QUALITY_SCORES = f"""
WITH {CLEANING_CTES}
SELECT source_file, count(*) AS record_count,
    count(*) - count(patient_name) AS no_name,
    count(*) - count(date_of_birth) AS no_birth_date,
    count(*) - count(gender) AS no_gender,
    count(*) - count(appointment_datetime) AS no_time,
    count(*) - count(doctor_name) AS no_doctor,
    count(*) - count(follow_up) AS no_follow_up,
    count(*) FILTER (date_of_birth > appointment_datetime) AS born_after_visit,
    count(patient_name || gender || doctor_name || follow_up)
        FILTER (date_of_birth <= appointment_datetime) AS clean_records,
    1 - (no_name + no_birth_date + no_gender + no_time + no_doctor + no_follow_up
        + born_after_visit) / (7 * record_count) AS quality_score
FROM cleaned GROUP BY source_file
"""

LAYER_ROW_COUNTS = f"""
WITH {CLEANING_CTES}
SELECT count(*) AS bronze_rows,
    count(*) FILTER (row_order <> kept_row_order) AS duplicates_removed,
    count(*) FILTER (row_order = kept_row_order) AS silver_rows,
    count(*) FILTER (row_order = kept_row_order AND patient_name IS NULL) AS rejected_rows
FROM cleaned
"""

_EMPTY_TO_NULL_EXPRS = ", ".join(
    f"nullif({name}, '') AS {name}" for name in (*RECORD_FIELDS, "source_file")
)

BRONZE_CSV_ROUND_TRIP = f"SELECT * REPLACE ({_EMPTY_TO_NULL_EXPRS}) FROM bronze_records"
