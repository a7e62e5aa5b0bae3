"""Read and write standard CSV (RFC 4180) that round-trips exactly.

Spark's defaults would trim whitespace, escape quotes with backslashes and split a record at a
quoted line break. Multiline CSV is not splittable, so exports are written as multiple files of
bounded size and read one file per task.
"""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import BooleanType, StructField, StructType

from visitlake.operators.frames import union_all
from visitlake.sources import storage

RECORDS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV directory.

    Nulls are written as empty fields, booleans as True or False, and timestamps in ISO format with
    a space separator.
    """
    storage.require_safe_to_overwrite(df.sparkSession, path)
    formatted_df = df.select(*(_format_as_string(column) for column in df.schema))
    writer = formatted_df.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=RECORDS_PER_FILE
    )
    writer.csv(path, mode="overwrite")


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read standard CSV, treating empty fields as null.

    With a schema, a mismatched header or value is an error. Without one, all columns are strings
    named from the header, and CRLF line endings, as saved by some editors, are also accepted.
    """
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    }
    groups = {"\n": path} if schema else _group_files_by_line_ending(spark, path)
    return union_all(
        spark.read.options(**options | {"lineSep": line_ending}).csv(files, schema)
        for line_ending, files in groups.items()
    )


def _group_files_by_line_ending(
    spark: SparkSession, path: str
) -> dict[str, str | list[str]]:
    """Group files by the line ending of their header row.

    Spark's automatic detection would also normalize the line breaks inside quoted fields.
    """
    files = list(map(unquote, spark.read.text(path).inputFiles()))
    groups = defaultdict(list)
    with ThreadPoolExecutor() as pool:
        for file, header in zip(
            files, pool.map(partial(storage.first_line, spark), files)
        ):
            groups["\r\n" if header.endswith(b"\r") else "\n"].append(
                storage.escape_glob(file)
            )
    return groups if len(groups) > 1 else {next(iter(groups), "\n"): path}


def _format_as_string(column: StructField) -> Column:
    value = col(f"`{column.name}`")
    if isinstance(column.dataType, BooleanType):
        value = when(value, "True").when(~value, "False")
    return value.cast("string").alias(column.name)
