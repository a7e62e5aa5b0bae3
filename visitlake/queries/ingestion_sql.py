"""DuckDB reference SQL for the ingestion queries."""

from visitlake.queries.cleaning_sql import build_cleaning_ctes
from visitlake.queries.fragments_sql import FOLLOW_UP_MEASURES, present, parse_dates_sql
from visitlake.schema import FEED_HEADERS, RECORD_FIELDS

_DATE_REPAIR_CANDIDATES = """
SELECT unnest([fields[4], fields[5], fields[4] || ' ' || fields[5]]) FROM split
WHERE len(fields) = 11
"""

_NAMED_FIELDS = ", ".join(
    f"{present(f'healed[{position}]')} AS {name}"
    for position, name in enumerate(RECORD_FIELDS, start=1)
)

# Defines the `graded` (each line with its parse status), `ingested` and `bronze` (adds row_order)
# CTEs. A line's quoting is valid if concatenating its matched fields reproduces the whole line.
INGEST_STEPS = rf"""
pieces AS (
    SELECT *, regexp_extract_all(line_text || ',', '(?:"(?:[^"]|"")*"|[^",][^,]*|),') AS found
    FROM (SELECT source_file, line_no, line_text AS original,
        if(line_no = 1, regexp_replace(line_text, '^\x{{FEFF}}', ''), line_text) AS line_text
        FROM feed_lines)
),
split AS MATERIALIZED (
    SELECT source_file, line_no, original AS line_text,
        CASE WHEN array_to_string(found, '') = pieces.line_text || ',' THEN
            [if(piece LIKE '"%', replace(piece[2:-3], '""', '"'), regexp_replace(piece, ',$', ''))
                FOR piece IN found] END AS fields
    FROM pieces
),
line_dates AS MATERIALIZED ({parse_dates_sql(_DATE_REPAIR_CANDIDATES)}),
graded AS MATERIALIZED (
    SELECT *, fields[4] || ' ' || fields[5] AS rejoined_date, CASE
        WHEN line_no = 1 THEN 'header'
        WHEN trim(line_text, ' ' || chr(9)) = '' THEN 'blank'
        WHEN fields IS NULL THEN 'broken_quote'
        WHEN len(fields) < 10 THEN 'padded'
        WHEN len(fields) = 10 THEN 'complete'
        WHEN len(fields) = 11 AND fields[4] || ' ' || fields[5] IN (SELECT raw FROM line_dates)
            AND fields[4] NOT IN (SELECT raw FROM line_dates)
            AND fields[5] NOT IN (SELECT raw FROM line_dates) THEN 'repaired'
        ELSE 'too_many_fields' END AS status
    FROM split
),
ingested AS (
    SELECT source_file, line_no, {_NAMED_FIELDS}, TIMESTAMP '2025-01-01' AS ingestion_date
    FROM (SELECT *, if(status = 'repaired', fields[1:3] || [rejoined_date] || fields[6:], fields)
        AS healed FROM graded WHERE status IN ('complete', 'padded', 'repaired'))
),
bronze AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY source_file, line_no) AS row_order FROM ingested
)"""

BRONZE_INGEST = f"WITH {INGEST_STEPS} SELECT * FROM ingested"

MALFORMED_LINES = f"""
WITH {INGEST_STEPS}
SELECT source_file, line_no, line_text, status AS problem, len(fields)::INT AS field_count
FROM graded WHERE status IN ('broken_quote', 'too_many_fields')
"""

REPAIRED_LINES = f"""
WITH {INGEST_STEPS}
SELECT source_file, line_no, line_text, rejoined_date FROM graded WHERE status = 'repaired'
"""

FEED_FILE_AUDIT = f"""
WITH {INGEST_STEPS}
SELECT source_file,
    count(*) FILTER (line_no = 1 AND fields = {list(FEED_HEADERS.values())}) > 0 AS header_ok,
    count(*) FILTER (line_no <> 1) AS data_lines,
    count(*) FILTER (status = 'blank') AS blank_lines,
    count(*) FILTER (status = 'complete') AS complete_lines,
    count(*) FILTER (status = 'padded') AS padded_lines,
    count(*) FILTER (status = 'repaired') AS repaired_lines,
    count(*) FILTER (status IN ('broken_quote', 'too_many_fields')) AS malformed_lines
FROM graded GROUP BY source_file
"""

FOLLOW_UP_FROM_RAW_FEED = f"""
WITH {INGEST_STEPS}, {build_cleaning_ctes("bronze")}
SELECT specialty, {FOLLOW_UP_MEASURES} FROM silver GROUP BY specialty
"""
