"""Test bronze-to-silver cleaning and the star schema build. All personal data is synthetic."""

import hashlib

from tests.support import at, records, collect_sorted_rows
from visitlake.operators import cleaning, profiling, star
from visitlake.schema import BRONZE, SILVER

VISIT = {
    "patient_name": "Ana Ode",
    "date_of_birth": "03/04/1990",
    "appointment_datetime": "2024-05-06 14:00",
}


def test_standardize_requires_exact_codes_and_trims_unicode_whitespace(spark):
    bronze_df = records(
        spark,
        BRONZE,
        [
            {
                "gender": "m",
                "follow_up": "YES",
                "reason": "\t Sore  Throat\N{NO-BREAK SPACE}\n",
            },
            {"gender": "Female", "follow_up": "False", "reason": "\N{EM SPACE}N/A "},
            {"gender": "male", "follow_up": "y", "reason": "none"},
            {"gender": " F", "follow_up": " yes", "reason": "  "},
        ],
    )
    standardized_df = cleaning.standardize_fields(bronze_df)
    assert collect_sorted_rows(
        standardized_df, "row_order", "gender", "follow_up", "reason"
    ) == [
        (1, "Male", True, "Sore  Throat"),
        (2, "Female", False, None),
        (3, None, None, "none"),
        (4, None, None, None),
    ]


def test_deduplication_keeps_first_record_regardless_of_date_format(spark):
    reformatted_dates = {
        "date_of_birth": "3rd April 1990",
        "appointment_datetime": "6/5/2024 2 PM",
    }
    bronze_df = records(
        spark,
        BRONZE,
        [
            VISIT | {"row_order": 9, "doctor_name": "Dr. Late", "notes": "N/A"},
            VISIT | reformatted_dates | {"row_order": -4, "doctor_name": "Dr. First"},
            VISIT | {"row_order": 10, "patient_name": "ANA ODE"},
        ],
    )
    assert collect_sorted_rows(
        cleaning.build_silver(bronze_df.repartition(3)), "row_order", "doctor_name"
    ) == [
        (-4, "Dr. First"),
        (10, None),
    ]
    assert collect_sorted_rows(profiling.duplicate_audit(bronze_df)) == [
        (9, "a.csv", -4, "a.csv", "doctor_name")
    ]


def test_null_names_are_deduplicated_separately_from_blank_names(spark):
    names = [None, "NULL", " ", "\t", " NULL"]
    bronze_df = records(
        spark, BRONZE, [VISIT | {"patient_name": name} for name in names]
    )
    silver_df = cleaning.build_silver(bronze_df)
    assert collect_sorted_rows(cleaning.rejected_records(silver_df), "row_order") == [
        (1,),
        (3,),
        (5,),
    ]
    assert collect_sorted_rows(profiling.layer_row_counts(bronze_df)) == [(5, 2, 3, 3)]


def test_patient_key_uses_null_placeholders_and_ignores_fractional_seconds(spark):
    patients_by_hash_input = {
        "Zoë_1990-04-03 00:00:00": ("Zoë", at("1990-04-03")),
        "nan_2024-03-10 02:30:00": (None, at("2024-03-10 02:30:00.75")),
        "Bo_NaT": ("Bo", None),
    }
    rows = [
        {"patient_name": name, "date_of_birth": dob}
        for name, dob in patients_by_hash_input.values()
    ]
    keyed_df = star.attach_patient_key(records(spark, SILVER, rows))
    assert [
        key for _, key in collect_sorted_rows(keyed_df, "row_order", "patient_id")
    ] == [
        hashlib.md5(hash_input.encode()).hexdigest()
        for hash_input in patients_by_hash_input
    ]


def test_build_star_preserves_fact_count_with_null_keys_and_conflicting_genders(spark):
    base_row = {"patient_name": "Ana Ode", "doctor_name": "Dr. Ume"}
    silver_df = records(
        spark,
        SILVER,
        [
            base_row | {"gender": "Female", "specialty": "Skin", "follow_up": True},
            {"appointment_datetime": at("2024-02-01 23:59")},
            base_row | {"gender": "Male", "specialty": "Eyes", "follow_up": False},
            {"appointment_datetime": at("2023-12-31 08:00")},
        ],
    )
    star_tables = star.build_star(silver_df)
    assert collect_sorted_rows(star_tables.doctors) == [
        (1, "Dr. Ume", "Skin"),
        (2, None, None),
        (3, "Dr. Ume", "Eyes"),
    ]
    keys = collect_sorted_rows(star_tables.appointments, "appointment_id", "doctor_id")
    assert keys == [(1, 1), (2, 2), (3, 3), (4, 2)]
    assert collect_sorted_rows(star.summary_stats(star_tables)) == [
        (3, 3, 4, "Skin|nan|Eyes", "2023-12-31 to 2024-02-01", "1/4")
    ]
