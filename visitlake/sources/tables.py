"""File-based tables with writes that are safe to retry after a crash."""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull
from pyspark.sql.types import StructType

from visitlake.schema import BIGINT, STRING, extend_schema, require_columns
from visitlake.scratch import BATCH_COMPRESSION, new_scratch_path
from visitlake.sources import storage
from visitlake.sources.csv_files import read_csv, write_csv

BATCH_COLUMN = "batch"
OUTCOME_COLUMN = "outcome"

# Readers rely on Spark's _SUCCESS marker, so enable it even if the cluster disables it.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    columns = (lit(None).cast(column.dataType).alias(column.name) for column in schema)
    return spark.range(0).select(*columns).limit(0)


@dataclass(frozen=True)
class Table:
    """A Parquet or CSV table with a declared schema, fully overwritten on each write.

    Parquet tables are partitioned by the `partition` column, if set.
    """

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"
    partition: str | None = None
    compression: str | None = field(default=None, kw_only=True)

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return storage.exists(self.spark, self.path)

    def read(self, *, verify: bool = False) -> DataFrame:
        """Read the table, or raise FileNotFoundError.

        Missing Parquet columns are read as null; `verify` checks a footer's schema to catch this.
        """
        if not self.exists():
            raise FileNotFoundError(
                f"The table at {self.path} is missing or incomplete"
            )
        if verify and self.file_format == "parquet" and not self._is_empty_folder():
            require_columns(
                self.path, self.spark.read.parquet(self.path).schema, self.schema
            )
        return self.scan()

    def scan(self) -> DataFrame:
        """Read the files without validation, for use by the job that just wrote them."""
        if self.file_format == "csv":
            return read_csv(self.spark, self.path, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def replace(self, rows: DataFrame, **metrics: Column) -> dict[str, int]:
        """Overwrite with the declared columns; return the row count and any aggregate `metrics`."""
        observation = Observation()
        metric_columns = (
            zeroifnull(metric).alias(name) for name, metric in metrics.items()
        )
        rows = rows.observe(
            observation, count("*").alias("rows"), *metric_columns
        ).select(self.schema.names)
        if self.file_format == "csv":
            write_csv(rows, self.path)
        else:
            storage.require_safe_to_overwrite(self.spark, self.path, self.partition)
            writer = rows.write.options(
                **_SUCCESS_MARKER_OPTIONS, partitionOverwriteMode="static"
            )
            writer.parquet(self.path, "overwrite", self.partition, self.compression)
        return observation.get

    def _is_empty_folder(self) -> bool:
        spark, path = self.spark, self.path
        return storage.is_directory(spark, path) and not storage.glob(
            spark, f"{path}/*"
        )


@dataclass(frozen=True)
class RoutedTables:
    """Tables written in a single pass, with each row routed by its `outcome` column."""

    spark: SparkSession
    path: str
    schemas: Mapping[str, StructType]
    file_format: str = "parquet"

    def table(self, outcome: str) -> Table:
        """Return the table handle for an outcome."""
        path = f"{self.path}/{OUTCOME_COLUMN}={outcome}"
        return Table(self.spark, path, self.schemas[outcome], self.file_format)

    def replace(self, rows: DataFrame, **metrics: Column) -> dict[str, int]:
        """Overwrite all tables; return their row counts and any aggregate `metrics`.

        `rows` must contain the columns of every table.
        """
        columns = {
            column.name: column for schema in self.schemas.values() for column in schema
        }
        combined_schema = extend_schema(
            StructType(list(columns.values())), **{OUTCOME_COLUMN: STRING}
        )
        predicates = {
            outcome: col(OUTCOME_COLUMN) == outcome for outcome in self.schemas
        }
        row_counts = {
            outcome: count_if(predicate) for outcome, predicate in predicates.items()
        }
        # Parquet readers prune the other tables' columns, but CSV files must not contain them.
        write_directly = self.file_format == "parquet"
        path = self.path if write_directly else new_scratch_path(self.spark, "routed")
        combined_table = Table(
            self.spark, path, combined_schema, partition=OUTCOME_COLUMN
        )
        write_metrics = combined_table.replace(rows, **row_counts, **metrics)
        for outcome, predicate in predicates.items():
            if write_directly:
                storage.make_directory(self.spark, self.table(outcome).path)
            else:
                self.table(outcome).replace(combined_table.scan().filter(predicate))
        return write_metrics


def save(rows: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite the table at `path` with `rows` and read it back."""
    table = Table(rows.sparkSession, path, rows.schema, file_format)
    table.replace(rows)
    return table.scan()


@dataclass(frozen=True)
class BlueGreenStore:
    """Two alternating directories, so that one can be read while the other is being written.

    A version is committed once its number is written to the marker next to its directory. Until
    then, or if the write fails, readers continue to see the previous version.
    """

    spark: SparkSession
    path: str

    def latest(self) -> int:
        """Return the current version number, or 0 if nothing has been published."""
        versions = (
            storage.read_marker(self.spark, self._marker(slot)) for slot in (0, 1)
        )
        return max(int(version or 0) for version in versions)

    def folder(self, version: int) -> str:
        """Return the directory for an existing or future version."""
        return f"{self.path}/{'odd' if version % 2 else 'even'}"

    @contextmanager
    def publishing(self) -> Iterator[str]:
        """Yield the inactive directory, and make it current if the block succeeds."""
        version = self.latest() + 1
        yield self.folder(version)
        storage.write_marker(self.spark, self._marker(version), str(version))

    def _marker(self, version: int) -> str:
        return f"{self.folder(version)}.release"


@dataclass(frozen=True)
class SnapshotTable(BlueGreenStore):
    """A table whose next snapshot can be computed from its current snapshot."""

    schema: StructType

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if nothing has been published."""
        version = self.latest()
        if not version:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.folder(version))

    def replace(self, rows: DataFrame) -> None:
        """Publish `rows` as the next version."""
        with self.publishing() as version_dir:
            Table(self.spark, version_dir, self.schema).replace(rows)


@dataclass(frozen=True)
class BatchTable:
    """A table written incrementally, with one partition per batch ID.

    Readers skip uncommitted batches, and rewriting a batch ID overwrites its partition, so retries
    neither lose nor duplicate rows.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str | None = None

    def has(self, batch_id: int) -> bool:
        """Return whether a batch is committed, without listing the others."""
        return storage.exists(self.spark, f"{self.batch(batch_id).path}/_SUCCESS")

    def batches(self) -> list[int]:
        """List the committed batch IDs in ascending order."""
        success_markers = storage.glob(
            self.spark, f"{self.path}/{BATCH_COLUMN}=*/_SUCCESS"
        )
        return sorted(
            int(re.search(r"(\d+)/_SUCCESS$", path)[1]) for path in success_markers
        )

    def batch(self, batch_id: int) -> Table:
        """Return the table handle for a batch."""
        path = f"{self.path}/{BATCH_COLUMN}={batch_id}"
        return Table(
            self.spark,
            path,
            self.schema,
            partition=self.partition,
            compression=BATCH_COMPRESSION,
        )

    def write(self, rows: DataFrame, batch_id: int) -> int:
        """Write one batch and return its row count."""
        return self.batch(batch_id).replace(rows)["rows"]

    def next_number(self) -> int:
        """Return the ID after the last committed batch, or 0 if there is none."""
        return max(self.batches(), default=-1) + 1

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_numbered().drop(BATCH_COLUMN)

    def read_numbered(self, before: int | None = None) -> DataFrame:
        """Read committed batches with a `batch` ID column, limited to IDs below `before` if set."""
        return self.read_batches(
            [n for n in self.batches() if before is None or n < before]
        )

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given committed batches with a `batch` ID column."""
        schema = extend_schema(self.schema, **{BATCH_COLUMN: BIGINT})
        if not batch_ids:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(self.batch(batch_id).path for batch_id in batch_ids)
        ).select(schema.names)
