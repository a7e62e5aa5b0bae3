"""Helpers for building test DataFrames and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from visitlake import schema
from visitlake.schema import Star
from visitlake.sources.dataset import SCHEMAS

HEADER = ",".join(schema.FEED_HEADERS.values())

# Map the DuckDB types used in query results to their Spark equivalents.
SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}

at = datetime.fromisoformat


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_arrow_table(table_schema, rows):
    """Create an Arrow table from dicts or tuples in schema order. Omitted columns are null."""
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(table_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(table_schema))


def table(spark, table_schema, rows):
    """Create a DataFrame from rows in a format accepted by `create_arrow_table`."""
    return spark.createDataFrame(create_arrow_table(table_schema, rows), table_schema)


def records(spark, table_schema, rows):
    """Create a bronze or silver DataFrame from dicts. `row_order` defaults to the input order."""
    audit_defaults = {"ingestion_date": at("2024-06-01"), "source_file": "a.csv"}
    numbered_rows = [
        {"row_order": row_order, **audit_defaults, **row}
        for row_order, row in enumerate(rows, start=1)
    ]
    return table(spark, table_schema, numbered_rows)


def create_star(spark, patients=(), doctors=(), appointments=()):
    """Create the star schema tables from patient, doctor and appointment rows."""
    table_rows = (patients, doctors, appointments)
    return Star(
        *(
            table(spark, spec.schema, rows)
            for spec, rows in zip(schema.STAR_TABLES, table_rows)
        )
    )


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame, or the selected columns, as sorted tuples with nulls first."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows):
    """Sort tuples with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(data_dir, statement):
    """Run a DuckDB SQL statement against the Parquet tables in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.execute(statement)


def assert_same_as_sql(df, data_dir, statement):
    """Assert that column names, types and rows match DuckDB's, within floating-point tolerance."""
    sql_result = run_sql(data_dir, statement)
    assert df.dtypes == [
        (name, SPARK_TYPES[str(sql_type)])
        for name, sql_type, *_ in sql_result.description
    ]
    actual = collect_sorted_rows(df)
    expected = sort_rows(sql_result.fetchall())
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12)
    return left == right
