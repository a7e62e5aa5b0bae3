"""MERGE INTO for plain Parquet, at a cost that does not grow with the number of batches."""

import json
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number, when
from pyspark.sql.types import StructType

from visitlake.operators.frames import repartition_for_write, union_all
from visitlake.operators.skew import join_on, apply_bloom_filter
from visitlake.schema import BIGINT, INT, extend_schema
from visitlake.scratch import materialize
from visitlake.sources import storage
from visitlake.sources.tables import BATCH_COLUMN, BatchTable, create_empty_df

TAIL_BATCHES_KEY = "spark.visitlake.upsert.tailBatches"
DEFAULT_TAIL_BATCHES = 16

PARTITION_COLUMN = "part"
_VERSION_COLUMN = "turn"
_REPLACES_BATCH_COLUMN = "replaces_batch"
_NUM_HASH_PARTITIONS = 32


def hash_partition(key: str) -> Column:
    """Return a hash partition expression for keys with no natural partition, such as a month."""
    return pmod(F.hash(key), lit(_NUM_HASH_PARTITIONS))


class UpsertTable:
    """A merge-on-read table with one current row per key, using null-safe key equality.

    Each batch appends only its inserted and updated rows to the `changes` log, which another stream
    can consume. An updated row references the batch whose version it supersedes. The log's tail is
    periodically compacted into a base partitioned by `part`: a low-cardinality integer determined
    by the key, such as a month. Reads scan only that base and the short uncompacted tail.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        part: Column,
    ) -> None:
        self.changes = BatchTable(
            spark,
            path,
            extend_schema(
                schema, **{PARTITION_COLUMN: INT, _REPLACES_BATCH_COLUMN: BIGINT}
            ),
        )
        base_schema = extend_schema(
            schema, **{BATCH_COLUMN: BIGINT, PARTITION_COLUMN: INT}
        )
        self._open_base = partial(_Base, spark, f"{path}.base", base_schema)
        self._columns = schema.names
        self._keys = list(keys)
        self._part = part.alias(PARTITION_COLUMN)

    def read(self, *, with_part: bool = False) -> DataFrame:
        """Read the current rows. Filtering on `part` enables partition pruning on the base."""
        current_df = self._current(self._open_base()).select(
            *self._columns, PARTITION_COLUMN
        )
        return current_df if with_part else current_df.drop(PARTITION_COLUMN)

    def read_with_actions(self, batch_id: int | None) -> DataFrame:
        """Read the current rows, each with the `action` applied by the latest batch, `batch_id`."""
        base = self._open_base()
        is_changed = (col(BATCH_COLUMN) == batch_id) & lit(batch_id in base.tail)
        change_type = when(col(_REPLACES_BATCH_COLUMN).isNull(), "inserted").otherwise(
            "updated"
        )
        action = when(is_changed, change_type).otherwise("unchanged")
        return self._current(base).select(*self._columns, action.alias("action"))

    def upsert(
        self,
        df: DataFrame,
        batch_id: int,
        *,
        update_when: Column,
        update: Mapping[str, Column] | None = None,
    ) -> None:
        """Insert rows with new keys, and update matched rows where `update_when` is true.

        `df` must have one row per key. Expressions refer to `new.<column>` and `old.<column>`.
        Updates use the new row's values, except for the columns overridden in `update`. Replaying a
        committed batch is a no-op.
        """
        if batch_id and not self.changes.has(batch_id):
            # Materialize: the rows are read three times, and their size decides the join strategy.
            source_df = materialize(df.select(*self._columns, self._part))
            df = self._changed(source_df, update_when, update or {})
        self.log(df, batch_id)

    def log(self, df: DataFrame, batch_id: int) -> None:
        """Idempotently commit a batch of rows with new keys, or of changes from another log."""
        if self.changes.has(batch_id):
            return
        base = self._open_base()
        if batch_id not in base.tail:
            partitions = _collect_partitions(self._tail(base))
            base.fold(self._current(base, partitions), partitions, before=batch_id)
        if _REPLACES_BATCH_COLUMN not in df.columns:
            df = df.withColumn(_REPLACES_BATCH_COLUMN, lit(None).cast(BIGINT))
        self.changes.write(
            df.withColumn(PARTITION_COLUMN, self._part).sortWithinPartitions(
                PARTITION_COLUMN
            ),
            batch_id,
        )

    def _tail(
        self, base: "_Base", partitions: Collection[int] | None = None, since: int = 0
    ) -> DataFrame:
        batch_ids = [
            batch_id
            for batch_id in base.tail
            if batch_id >= since and self.changes.has(batch_id)
        ]
        tail_df = self.changes.read_batches(batch_ids)
        return (
            tail_df
            if partitions is None
            else tail_df.filter(col(PARTITION_COLUMN).isin(list(partitions)))
        )

    def _current(
        self, base: "_Base", partitions: Collection[int] | None = None
    ) -> DataFrame:
        # Batch 0, often a full backfill, supersedes nothing. Skip it to keep this join side small.
        incremental_df = self._tail(base, partitions, since=1)
        superseded_df = incremental_df.select(
            *self._keys, col(_REPLACES_BATCH_COLUMN).alias(BATCH_COLUMN)
        ).dropna(subset=BATCH_COLUMN)
        versions_df = union_all([base.read(partitions), self._tail(base, partitions)])
        return join_on(
            versions_df,
            superseded_df,
            [*self._keys, BATCH_COLUMN],
            "left_anti",
            nulls_match=True,
        )

    def _changed(
        self, source_df: DataFrame, update_when: Column, update: Mapping[str, Column]
    ) -> DataFrame:
        join_condition = [
            col(f"new.{key}").eqNullSafe(col(f"old.{key}")) for key in self._keys
        ]
        is_matched = col(BATCH_COLUMN).isNotNull()
        values = {name: col(f"new.{name}") for name in source_df.columns}
        for name, value in update.items():
            values[name] = when(is_matched, value).otherwise(values[name])
        return (
            source_df.alias("new")
            .join(self._stored_rows(source_df).alias("old"), join_condition, "left")
            .filter(~is_matched | update_when)
            .select(
                *(v.alias(name) for name, v in values.items()),
                col(BATCH_COLUMN).alias(_REPLACES_BATCH_COLUMN),
            )
        )

    def _stored_rows(self, source_df: DataFrame) -> DataFrame:
        """Look up current rows for the source keys, pruning and Bloom filtering before any shuffle."""
        base = self._open_base()
        partitions = _collect_partitions(source_df)
        candidates_df = union_all([base.read(partitions), self._tail(base, partitions)])
        versions_df = apply_bloom_filter(candidates_df, source_df.select(self._keys))
        version_rank = row_number().over(
            Window.partitionBy(*self._keys).orderBy(desc(BATCH_COLUMN))
        )
        return versions_df.withColumn("_age", version_rank).filter(col("_age") == 1)


class _Base:
    """A snapshot of the compacted rows at open time, with the uncompacted batch IDs in `tail`.

    Each partition alternates between two directories. Compaction writes to the inactive ones and
    commits by writing a manifest that references them. The manifest also alternates between two
    files, so a crash at any point leaves the last committed state intact.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        manifests = (
            storage.read_marker(spark, self._note(compaction_id))
            for compaction_id in (0, 1)
        )
        self._folds, tail_bounds, versions = max(
            json.loads(manifest or "[0, [0, 0], []]") for manifest in manifests
        )
        self.tail = range(*tail_bounds)
        self._turns = dict(versions)

    def read(self, partitions: Collection[int] | None) -> DataFrame:
        selected_partitions = (
            self._turns.keys()
            if partitions is None
            else self._turns.keys() & partitions
        )
        if not selected_partitions:
            return create_empty_df(self._spark, self._schema)
        paths = (
            f"{self._path}/{PARTITION_COLUMN}={part}/{_VERSION_COLUMN}={self._turns[part]}"
            for part in selected_partitions
        )
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*paths).drop(_VERSION_COLUMN)

    def fold(self, df: DataFrame, partitions: Collection[int], before: int) -> None:
        """Overwrite `partitions` with the compacted `df`, and start a new tail at batch `before`."""
        next_versions = {part: 1 - self._turns.get(part, 1) for part in partitions}
        if partitions:
            version = (
                col(PARTITION_COLUMN)
                .isin([part for part in partitions if next_versions[part]])
                .cast("int")
            )
            partitioned_df = repartition_for_write(
                df.select(self._schema.names), PARTITION_COLUMN
            ).withColumn(_VERSION_COLUMN, version)
            writer = partitioned_df.write.option("partitionOverwriteMode", "dynamic")
            writer.parquet(
                self._path,
                mode="overwrite",
                partitionBy=[PARTITION_COLUMN, _VERSION_COLUMN],
            )
        tail_length = int(
            self._spark.conf.get(TAIL_BATCHES_KEY, str(DEFAULT_TAIL_BATCHES))
        )
        manifest = [
            self._folds + 1,
            [before, before + tail_length],
            list((self._turns | next_versions).items()),
        ]
        storage.write_marker(
            self._spark, self._note(self._folds + 1), json.dumps(manifest)
        )

    def _note(self, compaction_id: int) -> str:
        return f"{self._path}/_{'odd' if compaction_id % 2 else 'even'}.fold"


def _collect_partitions(df: DataFrame) -> set[int]:
    return {part for (part,) in df.select(PARTITION_COLUMN).distinct().collect()}
