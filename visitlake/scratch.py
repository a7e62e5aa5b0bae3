"""Scratch space on shared storage that all executors can access and that survives executor loss."""

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Batches are mostly hex keys and raw lines, which Snappy compresses poorly.
BATCH_COMPRESSION = "zstd"

_staging_path_factory: ContextVar[Callable[[], str] | None] = ContextVar(
    "staging_places", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    return f"{_shared_folder(spark).rstrip('/')}/visitlake/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back.

    This truncates the lineage and survives executor loss. Unlike checkpoint(), it also enables
    downstream column pruning and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path_factory = _staging_path_factory.get()
    path = path_factory() if path_factory else new_scratch_path(spark, "rows")
    mode, compression = (
        ("overwrite", BATCH_COMPRESSION) if path_factory else ("error", None)
    )
    rows.write.parquet(path, mode=mode, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


class StagingArea:
    """A scratch directory that a recurring job reuses to keep storage usage bounded."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = new_scratch_path(spark, "staging")

    @contextmanager
    def reused(self) -> Iterator[None]:
        """Make `materialize` overwrite the tables it wrote in the previous `reused` block."""
        counter = itertools.count()
        token = _staging_path_factory.set(lambda: f"{self._folder}/{next(counter)}")
        try:
            yield
        finally:
            _staging_path_factory.reset(token)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, with tasks running in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="visitlake-"))
    return sc.getCheckpointDir()
