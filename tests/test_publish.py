"""Tests for publishing to the catalog and a database. All people and credentials are fictional."""

import pytest

from tests.support import at, collect_sorted_rows, create_star
from visitlake.operators import constraints
from visitlake.schema import SchemaMismatchError
from visitlake.sources.warehouse import Warehouse

MAX_LENGTH_NAME = "\N{SLIGHTLY SMILING FACE}" * 100

VALID_STAR_ROWS = (
    [("a1", MAX_LENGTH_NAME, at("1000-01-01"), "Female"), ("f2", None, None, None)],
    [(1, " Dr. O'Ume ", "")],
    [
        (
            -5,
            "a1",
            1,
            at("2021-03-14 02:30:00.000001"),
            "two\nlines",
            "Rash ",
            None,
            True,
        ),
        (9, None, None, None, None, None, None, None),
    ],
)
INVALID_STAR_ROWS = (
    [
        ("a1", "Ana", None, None),
        ("a1", "Ana", None, "Male"),
        ("b2", "n" * 101, None, None),
    ],
    [(1, "Dr. Ume", "Skin"), (2, "Dr. Vo", "s" * 51)],
    [
        (1, "a1", 1),
        (2, "b2", 1),
        (3, "a1", 2),
        (4, "zz", 1, None, "l" * 201),
        (5, None, None),
    ],
)


def collect_star_rows(star):
    return tuple(collect_sorted_rows(df) for df in star)


def test_validation_quarantines_rows_with_first_failed_check(spark):
    valid, quarantined = constraints.validate_star(
        create_star(spark, *INVALID_STAR_ROWS)
    )
    assert collect_sorted_rows(valid.patients) == [("a1", "Ana", None, "Male")]
    assert collect_sorted_rows(valid.appointments, "appointment_id") == [(1,), (5,)]
    assert [
        collect_sorted_rows(df, spec.primary_key, "problem")
        for spec, df in quarantined.tables()
    ] == [
        [("a1", "repeated_key"), ("b2", "too_long")],
        [(2, "too_long")],
        [(2, "unknown_patient_id"), (3, "unknown_doctor_id"), (4, "too_long")],
    ]


def test_reports_null_and_duplicate_primary_keys(spark):
    star = create_star(spark, [(None, "Ana")], [(1,), (1,), (2,)], [(7,)])
    assert collect_sorted_rows(constraints.primary_key_violations(star)) == [
        ("doctors", "1", 2),
        ("patients", None, 1),
    ]


def test_create_tables_preserves_existing_table(spark, warehouse):
    columns = "doctor_id BIGINT, doctor_name VARCHAR(100), specialty VARCHAR(50)"
    spark.sql(f"CREATE DATABASE {warehouse.name} LOCATION '{warehouse.root}'")
    spark.sql(f"CREATE TABLE {warehouse.name}.doctors ({columns}) USING parquet")
    spark.sql(f"INSERT INTO {warehouse.name}.doctors VALUES (1, 'Dr. Ume', 'Skin')")
    warehouse.create_tables()
    assert collect_star_rows(warehouse.star()) == ([], [(1, "Dr. Ume", "Skin")], [])


def test_create_tables_raises_on_schema_mismatch(spark, warehouse):
    spark.sql(f"CREATE DATABASE {warehouse.name}")
    spark.sql(f"CREATE TABLE {warehouse.name}.doctors (doctor_id INT) USING parquet")
    with pytest.raises(SchemaMismatchError, match="doctors"):
        warehouse.create_tables()


def test_create_tables_rejects_tables_owned_by_another_warehouse(
    spark, warehouse, tmp_path
):
    warehouse.create_tables()
    with pytest.raises(ValueError, match="outside"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.name).create_tables()


def test_warehouse_path_supports_special_characters(spark, warehouse, tmp_path):
    custom_warehouse = Warehouse(spark, str(tmp_path / "St Ode's 100%"), warehouse.name)
    custom_warehouse.publish(create_star(spark, *VALID_STAR_ROWS))
    assert collect_star_rows(custom_warehouse.star()) == VALID_STAR_ROWS


def test_describe_reads_keys_from_catalog(spark, warehouse):
    warehouse.create_tables()
    spark.sql(
        f"ALTER TABLE {warehouse.name}.doctors UNSET TBLPROPERTIES ('visitlake.primary_key')"
    )
    doctors = warehouse.describe().filter("table_name = 'doctors'")
    assert collect_sorted_rows(doctors, "is_nullable", "key_kind") == [(True, None)] * 3
