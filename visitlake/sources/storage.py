"""Small-file operations on any file system Spark supports: local, HDFS or an object store."""

import re

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def first_line(spark: SparkSession, path: str, most_bytes: int = 1 << 14) -> bytes:
    """Return the bytes before a file's first line feed, reading at most `most_bytes`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(most_bytes)).partition(b"\n")[0]
    finally:
        stream.close()


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def require_safe_to_overwrite(
    spark: SparkSession, path: str, partition: str | None = None
) -> None:
    """Raise FileExistsError unless the path is unused or contains a table written by Spark.

    Overwriting clears the directory, so a mistyped path could otherwise delete unrelated files.
    """
    if not exists(spark, path) or exists(spark, f"{path}/_SUCCESS"):
        return
    names = [entry.rsplit("/", 1)[1] for entry in glob(spark, f"{path}/*")]
    output_prefixes = ("part-", "_temporary", *([f"{partition}="] if partition else []))
    if not is_directory(spark, path) or not all(
        name.startswith(output_prefixes) for name in names
    ):
        raise FileExistsError(f"{path} is not a saved table, so it is not replaced")


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a stage completion marker."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(f"{text}\n".encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the text saved by `write_marker`, or an empty string if it is missing or truncated."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        content = bytes(stream.readAllBytes())
    finally:
        stream.close()
    return content[:-1].decode() if content.endswith(b"\n") else ""


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
