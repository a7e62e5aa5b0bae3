"""Schemas for every layer and constraints for the warehouse tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BIGINT = LongType()
INT = IntegerType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of the schema with the given columns appended."""
    return StructType([*schema, *build_schema(**columns)])


# Maps the ten feed fields to their source CSV headers, including upstream misspellings.
FEED_HEADERS = {
    "patient_name": "Patient Name",
    "date_of_birth": "Patint DOB",
    "gender": "Patient Gendr",
    "appointment_datetime": "Appointment date time",
    "doctor_name": "Doctor name",
    "specialty": "Doctor specialty",
    "location": "Appointment location",
    "reason": "Reason for visit",
    "notes": "Note",
    "follow_up": "Follow up",
}
RECORD_FIELDS = tuple(FEED_HEADERS)
DATE_FIELDS = ("date_of_birth", "appointment_datetime")
TEXT_FIELDS = (
    "patient_name",
    "doctor_name",
    "specialty",
    "location",
    "reason",
    "notes",
)

PATIENT_FIELDS = ("patient_name", "date_of_birth", "gender")
DOCTOR_FIELDS = ("doctor_name", "specialty")
VISIT_DETAILS = ("location", "reason", "notes", "follow_up")

# Natural keys of a visit in silver and in the star schema. Leading with a timestamp sorts faster
# than leading with a name.
RECORD_KEY = ("appointment_datetime", "date_of_birth", "patient_name")
VISIT_KEY = ("patient_id", "appointment_datetime")

_RAW_COLUMNS = dict.fromkeys(RECORD_FIELDS, STRING)
_TYPED_COLUMNS = (
    _RAW_COLUMNS | dict.fromkeys(DATE_FIELDS, TIMESTAMP_NTZ) | {"follow_up": BOOLEAN}
)
_AUDIT_COLUMNS = {"ingestion_date": TIMESTAMP_NTZ, "source_file": STRING}
_LINE_COLUMNS = {"source_file": STRING, "line_no": BIGINT}

FEED_LINES = build_schema(**_LINE_COLUMNS, line_text=STRING)
MALFORMED_LINES = build_schema(
    **_LINE_COLUMNS, line_text=STRING, problem=STRING, field_count=INT
)
CHANGED_HEADERS = build_schema(source_file=STRING, line_text=STRING, lacks=STRING)
INGESTED = build_schema(**_LINE_COLUMNS, **_RAW_COLUMNS, ingestion_date=TIMESTAMP_NTZ)
BRONZE = build_schema(row_order=BIGINT, **_RAW_COLUMNS, **_AUDIT_COLUMNS)
BRONZE_WITH_LINES = build_schema(
    row_order=BIGINT, **_RAW_COLUMNS, **_AUDIT_COLUMNS, line_no=BIGINT, line_count=INT
)
SILVER = build_schema(row_order=BIGINT, **_TYPED_COLUMNS, **_AUDIT_COLUMNS)
SUMMARY_STATS = build_schema(
    total_patients=BIGINT,
    total_doctors=BIGINT,
    total_appointments=BIGINT,
    specialties=STRING,
    date_range=STRING,
    follow_up_ratio=STRING,
)


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table's schema, keys and maximum string lengths (in Unicode code points)."""

    name: str
    schema: StructType
    primary_key: str
    limits: Mapping[str, int]
    foreign_keys: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


PATIENTS = TableSpec(
    "patients",
    build_schema(
        patient_id=STRING,
        patient_name=STRING,
        date_of_birth=TIMESTAMP_NTZ,
        gender=STRING,
    ),
    primary_key="patient_id",
    limits={"patient_id": 32, "patient_name": 100, "gender": 10},
)
DOCTORS = TableSpec(
    "doctors",
    build_schema(doctor_id=BIGINT, doctor_name=STRING, specialty=STRING),
    primary_key="doctor_id",
    limits={"doctor_name": 100, "specialty": 50},
)
APPOINTMENTS = TableSpec(
    "appointments",
    build_schema(
        appointment_id=BIGINT,
        patient_id=STRING,
        doctor_id=BIGINT,
        appointment_datetime=TIMESTAMP_NTZ,
        location=STRING,
        reason=STRING,
        notes=STRING,
        follow_up=BOOLEAN,
    ),
    primary_key="appointment_id",
    limits={"patient_id": 32, "location": 200, "reason": 200, "notes": 500},
    foreign_keys={"patient_id": "patients", "doctor_id": "doctors"},
)

# Dimensions come first, which matches the Star field order and satisfies foreign keys on load.
STAR_TABLES = (PATIENTS, DOCTORS, APPOINTMENTS)

# Booking systems may include each visit's scheduled duration; the warehouse does not store it.
BOOKED_APPOINTMENTS = extend_schema(APPOINTMENTS.schema, duration_minutes=INT)

# Stored appointments are partitioned by this column, so date filters and incremental loads scan
# only the relevant months.
VISIT_MONTH = "visit_month"
MONTHLY_APPOINTMENTS = extend_schema(APPOINTMENTS.schema, visit_month=INT)

# Gold also stores the date: Spark can skip Parquet pages on DATE filters, but not TIMESTAMP_NTZ.
GOLD_APPOINTMENTS = extend_schema(
    APPOINTMENTS.schema, visit_date=DateType(), visit_month=INT
)


class Star(NamedTuple):
    """The star schema's two dimension tables and its fact table."""

    patients: DataFrame
    doctors: DataFrame
    appointments: DataFrame

    def tables(self) -> list[tuple[TableSpec, DataFrame]]:
        """Return (spec, DataFrame) pairs, dimensions first."""
        return list(zip(STAR_TABLES, self))


class SchemaMismatchError(ValueError):
    """Raised when a stored table does not match its declared schema."""


def require_columns(table: str, actual: StructType, expected: StructType) -> None:
    """Raise if an expected column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {column.name: column.dataType for column in actual}
    if any(actual_types.get(column.name) != column.dataType for column in expected):
        raise SchemaMismatchError(
            f"{table} has {actual.simpleString()}, but {expected.simpleString()} is declared"
        )
