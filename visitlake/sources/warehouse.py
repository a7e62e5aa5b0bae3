"""The published star schema: three typed tables in the Spark catalog, also queryable with SQL."""

import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, when

from visitlake.operators.frames import create_small_dataframe
from visitlake.schema import (
    BOOLEAN,
    INT,
    STAR_TABLES,
    STRING,
    SchemaMismatchError,
    Star,
    TableSpec,
    extend_schema,
    build_schema,
)
from visitlake.scratch import new_scratch_path
from visitlake.session import run_concurrently
from visitlake.sources import storage
from visitlake.sources.tables import OUTCOME_COLUMN, BlueGreenStore, RoutedTables, Table

# Spark reads a VARCHAR(n) column as a string and stores its declared type under this metadata key.
_VARCHAR_TAG = "__CHAR_VARCHAR_TYPE_STRING"

# The catalog does not support constraints, so keys are recorded in these table properties.
_KEY_PROPERTIES = {
    "primary": "visitlake.primary_key",
    "foreign": "visitlake.foreign_keys",
}

_COLUMN_LISTING_SCHEMA = build_schema(
    table_name=STRING,
    position=INT,
    column_name=STRING,
    data_type=STRING,
    is_nullable=BOOLEAN,
    key_kind=STRING,
)


@dataclass(frozen=True)
class Warehouse:
    """The catalog database `name`, with its data files under `root`.

    Publishing is blue-green: new data is written alongside the old, and the table locations switch
    only after all three writes complete. A failed load leaves the published tables unchanged.
    """

    spark: SparkSession
    root: str
    name: str = "visitlake"

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return a handle to a new, empty warehouse in the shared scratch space."""
        return cls(
            spark, new_scratch_path(spark, "warehouse"), f"visitlake_{uuid.uuid4().hex}"
        )

    def is_published(self) -> bool:
        """Return whether any load has completed under `root`."""
        return self._releases.latest() > 0

    def create_tables(self) -> None:
        """Create missing tables, validate existing ones, and point all at the latest release.

        This also registers an existing warehouse in a session without a persistent catalog. Raises
        if a table's columns differ from the declared schema or its location is outside `root`.
        """
        root = storage.qualify_path(self.spark, self.root)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` {_location_clause(root)}"
        )
        release = self._releases.latest()
        release_dir = self._releases.folder(release)
        for spec in STAR_TABLES:
            table = self._table(spec)
            path = self._files(release_dir, spec).table("loaded").path
            expected = _get_column_definitions(spec)
            if not self.spark.catalog.tableExists(table):
                storage.make_directory(self.spark, path)
                columns_ddl = ", ".join(
                    f"{name} {data_type}" for name, data_type in expected
                )
                clauses = f"USING parquet {_location_clause(path)} {_key_properties_clause(spec)}"
                self.spark.sql(f"CREATE TABLE {table} ({columns_ddl}) {clauses}")
                continue
            actual = self._actual_columns(spec)
            location = self._actual_location(spec)
            if actual != expected:
                raise SchemaMismatchError(
                    f"{table} has {actual}, but {expected} is declared"
                )
            if not location.startswith(f"{root}/"):
                raise ValueError(
                    f"{table} keeps its files in {location}, outside {root}"
                )
            if release and location != path:
                self.spark.sql(f"ALTER TABLE {table} SET {_location_clause(path)}")
            self.spark.catalog.refreshTable(table)

    def describe(self) -> DataFrame:
        """List the columns and keys registered in the catalog."""
        rows = []
        for spec in STAR_TABLES:
            key_types = self._actual_keys(spec)
            for position, (name, data_type) in enumerate(
                self._actual_columns(spec), start=1
            ):
                key_type = key_types.get(name)
                rows.append(
                    (
                        spec.name,
                        position,
                        name,
                        data_type,
                        key_type != "primary",
                        key_type,
                    )
                )
        sql_type = replace("data_type", lit("timestamp_ntz"), lit("datetime"))
        return create_small_dataframe(
            self.spark, rows, _COLUMN_LISTING_SCHEMA
        ).withColumn("data_type", sql_type)

    def publish(self, star: Star) -> dict[str, dict[str, int]]:
        """Overwrite all three tables with a validated star schema, reading each input table once.

        Rows with a `problem` go to their table's quarantine instead, which is part of the release.
        Returns per-table counts of loaded (`rows`) and quarantined (`set_aside`) rows.
        """

        def add_outcome(df: DataFrame) -> DataFrame:
            problem = (
                col("problem") if "problem" in df.columns else lit(None).cast(STRING)
            )
            outcome = when(problem.isNull(), "loaded").otherwise("set_aside")
            return df.withColumns({"problem": problem, OUTCOME_COLUMN: outcome})

        self.create_tables()
        with self._releases.publishing() as release_dir:
            write_tasks = {
                spec.name: partial(
                    self._files(release_dir, spec).replace, add_outcome(df)
                )
                for spec, df in star.tables()
            }
            row_counts = run_concurrently(self.spark, write_tasks)
        self.create_tables()
        return {
            "rows": {name: counts["loaded"] for name, counts in row_counts.items()},
            "set_aside": {
                name: counts["set_aside"] for name, counts in row_counts.items()
            },
        }

    def star(self) -> Star:
        """Read the published tables."""
        return Star(*(self.spark.table(self._table(spec)) for spec in STAR_TABLES))

    def star_from_files(self) -> Star:
        """Read and verify the published tables without creating anything in the catalog."""
        release_dir = self._releases.folder(self._releases.latest())
        tables = (
            self._files(release_dir, spec).table("loaded") for spec in STAR_TABLES
        )
        return Star(*(table.read(verify=True) for table in tables))

    def set_aside(self, spec: TableSpec) -> Table:
        """Return a table's quarantine: rows excluded from the latest load, with their `problem`."""
        return self._files(self._releases.folder(self._releases.latest()), spec).table(
            "set_aside"
        )

    @property
    def _releases(self) -> BlueGreenStore:
        return BlueGreenStore(self.spark, storage.qualify_path(self.spark, self.root))

    def _files(self, release_dir: str, spec: TableSpec) -> RoutedTables:
        schemas = {
            "loaded": spec.schema,
            "set_aside": extend_schema(spec.schema, problem=STRING),
        }
        return RoutedTables(self.spark, f"{release_dir}/{spec.name}", schemas)

    def _table(self, spec: TableSpec) -> str:
        return f"`{self.name}`.{spec.name}"

    def _actual_columns(self, spec: TableSpec) -> list[tuple[str, str]]:
        return [
            (
                field.name,
                field.metadata.get(_VARCHAR_TAG, field.dataType.simpleString()),
            )
            for field in self.spark.table(self._table(spec)).schema
        ]

    def _actual_keys(self, spec: TableSpec) -> dict[str, str]:
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self._table(spec)}").collect()
        )
        key_columns = {
            key_type: properties.get(name, "").split()
            for key_type, name in _KEY_PROPERTIES.items()
        }
        return {
            column: key_type
            for key_type, columns in key_columns.items()
            for column in columns
        }

    def _actual_location(self, spec: TableSpec) -> str:
        table_info = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._table(spec)}"
        ).collect()
        return {row.col_name: row.data_type for row in table_info}.get("Location", "")


def _location_clause(path: str) -> str:
    escaped = path.replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"


def _get_column_definitions(spec: TableSpec) -> list[tuple[str, str]]:
    varchar_types = {
        name: f"varchar({max_length})" for name, max_length in spec.limits.items()
    }
    return [
        (c.name, varchar_types.get(c.name, c.dataType.simpleString()))
        for c in spec.schema
    ]


def _key_properties_clause(spec: TableSpec) -> str:
    keys = {"primary": spec.primary_key, "foreign": " ".join(spec.foreign_keys)}
    properties = (
        f"'{_KEY_PROPERTIES[key_type]}' = '{columns}'"
        for key_type, columns in keys.items()
    )
    return f"TBLPROPERTIES ({', '.join(properties)})"
