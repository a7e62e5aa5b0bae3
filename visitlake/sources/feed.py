"""Read source CSV files as a DataFrame of (source_file, line_no, line_text)."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
)

from visitlake.operators.skew import skew_aware_join, measured
from visitlake.schema import FEED_LINES
from visitlake.scratch import materialize
from visitlake.sources import storage
from visitlake.sources.tables import Table


def read_feed(
    spark: SparkSession, path: str, line_ending: str | None = None
) -> DataFrame:
    """Read a feed's lines, or raise FileNotFoundError.

    `path` is a CSV file or a directory of CSV files. If it ends in .parquet, it is a table of lines
    compacted from such files, as is common for archives of many small files.
    """
    if is_parquet_feed(path):
        return Table(spark, path, FEED_LINES).read()
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"There is no feed at {path}")
    text_df = spark.read.text(path, lineSep=line_ending, recursiveFileLookup=True)
    return add_line_numbers(add_source_metadata(text_df, path))


def is_parquet_feed(path: str) -> bool:
    """Return whether the path refers to a Parquet table of lines rather than CSV files."""
    return path.rstrip("/").endswith(".parquet")


def add_source_metadata(text_df: DataFrame, root: str) -> DataFrame:
    """Add each line's `source_file` (relative to `root`) and input `split` offset."""
    spark = text_df.sparkSession
    root_path = urlsplit(
        storage.qualify_path(spark, root), allow_fragments=False
    ).path.rstrip("/")
    depth = root_path.count("/") - (0 if storage.is_directory(spark, root) else 1)
    relative_path = regexp_replace(
        "_metadata.file_path", rf"^[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/", ""
    )
    return text_df.select(
        url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias("source_file"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line_text"),
    )


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Assign 1-based line numbers within each file, even if it spans multiple input splits.

    Each task assigns sequential IDs, which are then offset using the line counts of the file's
    preceding splits. The IDs are materialized first, since a rescan could split files differently.
    """
    split_keys = ["source_file", "split"]
    indexed_df = materialize(
        lines_df.withColumn("counter", monotonically_increasing_id())
    )
    cumulative_lines = F.sum("length").over(
        Window.partitionBy("source_file").orderBy("split")
    )
    offsets_df = (
        indexed_df.groupBy(*split_keys)
        .agg(count("*").alias("length"), F.max("counter").alias("last_counter"))
        .select(*split_keys, (cumulative_lines - col("last_counter")).alias("shift"))
    )
    return skew_aware_join(
        indexed_df, measured(offsets_df), split_keys, spread_by="counter"
    ).select(
        "source_file", (col("counter") + col("shift")).alias("line_no"), "line_text"
    )
