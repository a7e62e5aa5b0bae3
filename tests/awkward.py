"""Small synthetic dataset covering the edge cases the schemas allow. Contains no real personal data.

Values are sampled from short lists to produce many nulls, ties, duplicates and near matches. The
data is skewed: one patient, doctor, timestamp and file each account for about a third of the rows.
"""

import hashlib
import random
from datetime import timedelta

import pyarrow.parquet as pq

from tests.support import HEADER, create_arrow_table, at
from visitlake import schema
from visitlake.sources.dataset import SCHEMAS

PATIENT_NAMES = [
    "Ana Ode",
    "ana  ode",
    "ANA\N{NO-BREAK SPACE}ODE",
    "Anna Ode",
    "Ana Od",
    "Ina Ode",
    "Ina Odd",
    "Ana \U00020bb7de",
    "Ana \N{FULLWIDTH LATIN SMALL LETTER O}de",
    "X",
    "Y",
    "nan",
    "",
    " ",
    None,
    "\N{SLIGHTLY SMILING FACE}" * 100,
    "n" * 101,
]
BIRTH_DATES = [
    at("1990-03-04"),
    at("1990-04-03"),
    at("1990-03-04 10:15:00.25"),
    at("1900-01-01"),
    at("1000-02-01"),
    at("1582-10-10"),
    at("2024-03-10 02:30"),
    None,
]
GENDERS = ["Female", "Male", None, "not recorded"]
DOCTOR_NAMES = ["Dr. Ume", "DR. UME", "Dr. Vo", "All", "", None, "d" * 101]
SPECIALTIES = ["Skin", "skin", "Eyes, Ears", "nan", None, "s" * 51]
APPOINTMENT_TIMES = [
    at("2021-03-14 02:30"),
    at("2021-03-14 02:00"),
    at("2021-03-14 03:00:30.5"),
    at("2021-04-13 02:30"),
    at("2021-04-13 02:30:00.000001"),
    at("2021-11-07 01:30"),
    at("2021-01-01 23:45"),
    at("2020-07-01"),
    at("2023-06-01"),
    at("2023-06-01 00:00:01"),
    at("2023-10-20 09:00"),
    None,
]
FREE_TEXTS = [
    "Cough",
    " cough\t",
    "\N{EM SPACE}COUGH",
    'says "ouch", twice',
    '"',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines\r",
    "lone\rreturn",
    "# not a comment",
    "N/A",
    " NULL ",
    "",
    " ",
    None,
    "\N{SLIGHTLY SMILING FACE}" * 200,
    "t" * 201,
]
DATE_STRINGS = [
    "03/04/1990",
    "3rd April 1990",
    "1990-04-03",
    "1990.4.3rd",
    "1990-03-04 1:05 pm",
    "04/13/1990",
    "13/04/1990 23:59:59",
    "Apr 3, 1990 12 AM",
    "14 Mar 2021 02:30",
    "30 Feb 1980",
    "30 feb 1980",
    "2021-06-31",
    "\N{EM SPACE}05-05-2005\t",
    "13/13/1990",
    "03/04/1990 24:00",
    "Unknown",
    " unknown",
    "NaN",
    "",
    None,
]
# Deliberately corrupted CSV fields.
MALFORMED_CSV_FIELDS = [
    '"open',
    '"shut"tight',
    'in"side',
    '""',
    '"""',
    "a,b",
    "June 21, 2024",
    "1,2",
    "",
]


def write_dataset(output_dir, seed=7, num_rows=300):
    """Write all six tables as Parquet, with `num_rows` setting the size of the large ones."""
    rng = random.Random(seed)

    def skewed_choice(values):
        return values[0] if rng.random() < 0.3 else rng.choice(values)

    def sample_ids(count):
        candidate_ids = [
            *range(-20, num_rows),
            *(rng.randrange(-(2**55), 2**55) for _ in range(num_rows)),
        ]
        return rng.sample(candidate_ids, count)

    def make_visit_details(flag_values):
        return [
            skewed_choice(FREE_TEXTS),
            skewed_choice(FREE_TEXTS),
            skewed_choice(FREE_TEXTS),
            rng.choice(flag_values),
        ]

    def make_raw_record():
        patient = [
            skewed_choice(PATIENT_NAMES + [" Ana Ode", " N/A", "N/A"]),
            skewed_choice(DATE_STRINGS),
        ]
        gender = rng.choice(["M", "f", "Female", "male", " M", "NULL", None])
        flag_values = ["Yes", "NO", "tRue", "y", " yes", "n/a", None]
        doctor = [skewed_choice(DOCTOR_NAMES), skewed_choice(SPECIALTIES)]
        return [
            *patient,
            gender,
            skewed_choice(DATE_STRINGS),
            *doctor,
            *make_visit_details(flag_values),
        ]

    def make_typed_record():
        patient = [
            skewed_choice(PATIENT_NAMES + ["New Face"]),
            skewed_choice(BIRTH_DATES),
            skewed_choice(GENDERS),
        ]
        doctor = [skewed_choice(DOCTOR_NAMES + ["Dr. New"]), skewed_choice(SPECIALTIES)]
        return [
            *patient,
            skewed_choice(APPOINTMENT_TIMES),
            *doctor,
            *make_visit_details([True, False, None]),
        ]

    def make_audit_fields():
        ingested_at = skewed_choice(APPOINTMENT_TIMES[:-1]) + timedelta(
            days=rng.choice([0, 7, 8, 30, 31])
        )
        return [
            ingested_at,
            skewed_choice(
                ["a.csv", "B.csv", "\N{LATIN SMALL LETTER E WITH ACUTE}.csv"]
            ),
        ]

    def make_csv_line():
        fields = [_csv_field(value, rng.random() < 0.2) for value in make_raw_record()]
        if rng.random() < 0.4:
            fields[skewed_choice([3, 0, 5, 9])] = rng.choice(MALFORMED_CSV_FIELDS)
        return ",".join(fields[: rng.choice([10] * 8 + [0, 1, 4])])

    demographics = sorted(
        {
            (
                skewed_choice(PATIENT_NAMES),
                skewed_choice(BIRTH_DATES),
                skewed_choice(GENDERS),
            )
            for _ in range(num_rows // 2)
        },
        key=str,
    )
    patients = [
        (_patient_key(name, birth_date), name, birth_date, gender)
        for name, birth_date, gender in demographics
    ]
    doctors = [
        (key, skewed_choice(DOCTOR_NAMES), skewed_choice(SPECIALTIES))
        for key in sample_ids(num_rows // 15)
    ]
    patient_ids = [
        _patient_key(PATIENT_NAMES[0], BIRTH_DATES[0]),
        *(row[0] for row in patients),
    ]
    patient_ids += ["unknown", "", "k" * 33, None, None]
    doctor_ids = [row[0] for row in doctors] + [-999, None]

    tables = {
        "feed_lines": [
            (
                file_name,
                line_number,
                (
                    HEADER
                    if line_number == 1 and file_name != "B.csv"
                    else make_csv_line()
                ),
            )
            for file_name, line_numbers in (
                ("a.csv", range(1, num_rows)),
                ("B.csv", range(1, num_rows, 3)),
            )
            for line_number in line_numbers
        ],
        "bronze_records": [
            (row_order, *make_raw_record(), *make_audit_fields())
            for row_order in sample_ids(num_rows)
        ],
        "silver_records": [
            (row_order, *make_typed_record(), *make_audit_fields())
            for row_order in sample_ids(num_rows)
        ],
        "patients": patients,
        "doctors": doctors,
        "appointments": [
            (
                key,
                skewed_choice(patient_ids),
                skewed_choice(doctor_ids),
                skewed_choice(APPOINTMENT_TIMES),
                *make_visit_details([True, False, None]),
            )
            + (skewed_choice([30, 60, 1, 0, -15, 3000, None]),)
            for key in sample_ids(num_rows)
        ],
    }
    schemas = SCHEMAS | {"appointments": schema.BOOKED_APPOINTMENTS}
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(schemas[name], rows), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def _patient_key(name, birth_date):
    birth_date_str = birth_date.strftime("%Y-%m-%d %H:%M:%S") if birth_date else "NaT"
    return hashlib.md5(
        f"{'nan' if name is None else name}_{birth_date_str}".encode()
    ).hexdigest()


def _csv_field(value, always_quote):
    text = (value or "").replace("\r", " ").replace("\n", " ")
    needs_quotes = always_quote or "," in text or '"' in text
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text
