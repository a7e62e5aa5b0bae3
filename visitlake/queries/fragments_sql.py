"""DuckDB SQL fragments shared by the `*_sql` modules."""

WHITESPACE_PATTERN = r"[\s\x0b\x85\p{Z}]"

# Strings treated as missing values.
NULL_TOKENS_SQL = """('', 'NULL', 'null', 'None', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""

RECORD_COLUMNS = """patient_name, date_of_birth, gender, appointment_datetime, doctor_name,
    specialty, location, reason, notes, follow_up"""

APPOINTMENT_COLUMNS = """appointment_id, patient_id, doctor_id, appointment_datetime, location,
    reason, notes, follow_up"""

FOLLOW_UP_MEASURES = """count(*) AS total_appointments,
    sum(follow_up::INT)::BIGINT AS follow_ups,
    ((20000 * sum(follow_up::INT) + count(follow_up)) // (2 * count(follow_up)))::DOUBLE / 100
        AS follow_up_percentage"""


def trim_whitespace(expr: str) -> str:
    """Build an expression that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def present(expr: str) -> str:
    """Build an expression that replaces missing-value tokens with null."""
    return f"CASE WHEN {expr} NOT IN {NULL_TOKENS_SQL} THEN {expr} END"


def patient_key(birth_date_col: str = "date_of_birth") -> str:
    """Build the patient key expression: an MD5 hash of `patient_name` and the birth date."""
    birth_date_expr = (
        f"coalesce(strftime({birth_date_col}, '%Y-%m-%d %H:%M:%S'), 'NaT')"
    )
    return f"md5(coalesce(patient_name, 'nan') || '_' || {birth_date_expr})"


def same(left: str, right: str, *columns: str) -> str:
    """Build a null-safe equality join condition between two tables on `columns`."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in columns
    )


def parse_dates_sql(raw_dates_query: str) -> str:
    """Build a query that parses the date strings from the single-column `raw_dates_query`.

    Tries year-month-day, day-month-year and month-day-year, in that order. The query returns one
    row per distinct parseable string: `raw`, the parsed timestamp `moment`, and format metadata
    (`year_first`, `all_numeric`, `impossible`, `first_part` and `second_part`).
    """
    return rf"""
    WITH cut AS (
        SELECT raw, regexp_extract(lower({trim_whitespace("raw")}),
            '^([a-z0-9]+)[ ./,-]+([a-z0-9]+)[ ./,-]+([a-z0-9]+)(?: +(.+))?$',
            ['a', 'b', 'c', 'clock']) AS part
        FROM (SELECT DISTINCT * FROM ({raw_dates_query})) AS texts(raw)
    ),
    readings AS (
        SELECT *, 1 AS preference, part.a AS y, part.b AS m, part.c AS d FROM cut
        UNION ALL SELECT *, 2, part.c, part.b, part.a FROM cut
        UNION ALL SELECT *, 3, part.c, part.a, part.b FROM cut
    ),
    months AS (
        SELECT DISTINCT month(first_day) AS month_no, unnest([
            lower(strftime(first_day, '%B')), lower(strftime(first_day, '%b')),
            strftime(first_day, '%m'), strftime(first_day, '%-m')]) AS m
        FROM (SELECT make_date(2000, range, 1) AS first_day FROM range(1, 13))
    ),
    chosen AS (
        SELECT *, try_cast(y AS INT) AS year_no,
            try_cast(regexp_extract(d, '^(\d\d?)(st|nd|rd|th)?$', 1) AS INT) AS day_no,
            regexp_extract(part.clock, '^(\d\d?)(?::([0-5]\d))?(?::([0-5]\d))?(?: +(am|pm))?$',
                ['h', 'mi', 's', 'half']) AS clock
        FROM readings JOIN months USING (m)
        WHERE regexp_full_match(y, '[1-9]\d\d\d') AND day_no BETWEEN 1 AND 31
        QUALIFY row_number() OVER (PARTITION BY raw ORDER BY preference) = 1
    ),
    timed AS (
        SELECT *, try_cast(clock.h AS INT) AS written_hour,
            day_no > day(last_day(make_date(year_no, month_no, 1))) AS impossible,
            CASE WHEN part.clock = '' THEN 0
                WHEN clock.half = '' AND clock.mi <> '' AND written_hour <= 23 THEN written_hour
                WHEN clock.half <> '' AND clock.s = '' AND written_hour BETWEEN 1 AND 12
                    THEN written_hour % 12 + if(clock.half = 'pm', 12, 0) END AS hour_no
        FROM chosen
    )
    SELECT raw, impossible, preference = 1 AS year_first,
        part.a AS first_part, part.b AS second_part,
        regexp_full_match(part.a || part.b || part.c, '\d+') AS all_numeric,
        make_timestamp(year_no, month_no, if(impossible, if(month_no = 2, 28, 30), day_no), hour_no,
            ('0' || clock.mi)::INT, ('0' || clock.s)::INT) AS moment
    FROM timed WHERE hour_no IS NOT NULL
    """
