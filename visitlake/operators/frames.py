"""DataFrame utilities shared across operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    first,
    inline,
    lit,
    min_by,
    spark_partition_id,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

_MIN_FILE_ROWS = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine single-row aggregates that have different columns into one row."""
    combined = union_all(aggregates)
    return combined.agg(
        *(first(name, ignorenulls=True).alias(name) for name in combined.columns)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few rows, such as a job report, without starting Python workers."""
    row_structs = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(row_structs.cast(f"array<{schema.simpleString()}>"))
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated once per row.

    With plain withColumns(), the optimizer inlines an expression into every filter that references
    it. A generator acts as an optimizer barrier, and a single-element one has negligible overhead.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    temp_col = "_once".ljust(max(map(len, rows.columns)) + 1, "_")
    exploded = rows.withColumn(temp_col, explode(array(values)))
    return exploded.withColumns({name: col(temp_col)[name] for name in columns}).drop(
        temp_col
    )


def repartition_for_write(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Rebalance rows before a write so that tasks do not each write a small file per partition."""
    return rows.hint("rebalance", *partition_cols)


def has_enough_rows_per_file(rows: DataFrame, partition_col: str) -> bool:
    """Return whether output files would average enough rows to skip `repartition_for_write`."""
    file_groups = rows.select(
        spark_partition_id().alias("task"), partition_col
    ).groupBy("task", partition_col)
    return (
        file_groups.count().agg(zeroifnull(avg("count"))).first()[0] >= _MIN_FILE_ROWS
    )


def unpivot_measures(
    label_col: str, measures: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return a generator that emits one row per entry of `measures`, with its key in `label_col`."""
    return inline(
        array(
            *(
                struct(
                    lit(label).alias(label_col),
                    *(v.alias(name) for name, v in values.items()),
                )
                for label, values in measures.items()
            )
        )
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Column | str, **totals: Column
) -> DataFrame:
    """Keep the row with the lowest `order` per key, adding any `totals` over all the key's rows.

    Null keys compare equal. Partial aggregation reduces a key's duplicates to one row per map task
    before the shuffle; dropDuplicates() does the same, but keeps an arbitrary row.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    first_rows = rows.groupBy(*keys).agg(
        min_by(struct(*value_columns), order).alias("_first"),
        *(total.alias(name) for name, total in totals.items()),
    )
    return first_rows.select(*keys, "_first.*", *totals).select(*rows.columns, *totals)


def project_and_rename(rows: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using `column_mapping`, which maps old names to new names."""
    return rows.select(
        *(col(f"`{old}`").alias(new) for old, new in column_mapping.items())
    )


def normalize_column_names(rows: DataFrame) -> DataFrame:
    """Trim and lowercase every column name, and replace spaces with underscores."""
    return rows.toDF(*(name.strip().lower().replace(" ", "_") for name in rows.columns))
