"""Row numbering, ranking and running aggregates that never process a large group in one task.

The approach is a block-wise prefix scan: split an ordered group into consecutive blocks, run a
window within each block, then compute each block's offset in a small pass over the block totals.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    least,
    lit,
    rank,
    shiftright,
    spark_partition_id,
    zeroifnull,
)

from visitlake.operators.skew import (
    hot_key_shards,
    is_broadcastable,
    join_on,
    skew_aware_join,
    measured,
)
from visitlake.scratch import materialize

# Rows are numbered in blocks of 2**12 possible values, and block totals in blocks of 2**18.
_ROW_BITS = 12
_TOTAL_BITS = 18


class _Aggregator(NamedTuple):
    """An aggregate function and a combiner for two partial results, either of which may be null."""

    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


_SUM_AGGREGATOR = _Aggregator(
    F.sum, lambda left, right: coalesce(left + right, left, right)
)
_MIN_AGGREGATOR = _Aggregator(F.min, least)


def number_rows(
    df: DataFrame,
    order_by: str,
    output_col: str,
    *,
    after: int = 0,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Number rows `after` + 1, `after` + 2, ... without gaps, ordered by a unique integer column.

    Block IDs are the column's high-order bits, with as many levels as its range requires. This
    bounds every window partition regardless of skew, and the rows are shuffled only once. Passing
    the column's minimum and maximum as `bounds` avoids the scan that would compute them.
    """
    low, high = (
        bounds
        or df.agg(zeroifnull(F.min(order_by)), zeroifnull(F.max(order_by))).first()
    )
    shifts = range(
        _ROW_BITS, max((high - low).bit_length(), _ROW_BITS + 1), _TOTAL_BITS
    )
    blocks = {
        f"_block_{bits}": shiftright(zeroifnull(order_by), bits)
        for bits in shifts[::-1]
    }
    with_ones = df.withColumns({**blocks, output_col: lit(1).cast("bigint")})
    preceding_counts = _aggregate_preceding_in_blocks(
        with_ones, [], list(blocks), [order_by], [output_col], _SUM_AGGREGATOR
    )
    return preceding_counts.withColumn(
        output_col, zeroifnull(output_col) + (after + 1)
    ).drop(*blocks)


def number_dimension_rows(
    dimension: DataFrame, order_by: str, output_col: str, *, after: int = 0
) -> DataFrame:
    """Number a dimension like `number_rows`, in one window if broadcastable (the usual case)."""
    dimension = measured(dimension)
    if not is_broadcastable(dimension):
        return number_rows(dimension, order_by, output_col, after=after)
    row_number = F.row_number().over(Window.orderBy(order_by)).cast("bigint")
    return dimension.withColumn(output_col, row_number + after)


def with_rank(
    report: DataFrame, measure: str, *, no_larger_than: DataFrame
) -> DataFrame:
    """Add `position`, the rank by descending `measure`, with nulls last and gaps after ties.

    `no_larger_than` is a table with at least as many rows as the report. If it is broadcastable,
    a single window is used. Otherwise only the distinct values of the measure are ranked: counts
    that sum to N have fewer than sqrt(2N) + 1 distinct values, and percentages at most 10,001.
    """
    rank_window = Window.orderBy(desc_nulls_last(measure))
    if is_broadcastable(no_larger_than):
        return report.withColumn("position", rank().over(rank_window).cast("bigint"))
    report = materialize(report)
    preceding_count = F.sum("count").over(rank_window) - col("count")
    ranks = (
        report.groupBy(measure)
        .count()
        .select(measure, (preceding_count + 1).alias("position"))
    )
    return skew_aware_join(
        report, ranks, measure, spread_by=report.columns[0], nulls_match=True
    )


def with_preceding_sums(
    df: DataFrame, key: str, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add the sum of each amount over the preceding rows with the same key, sorted by `order_by`."""
    totals = _aggregate_preceding_by_key(
        df.withColumns(amounts), key, order_by, list(amounts), _SUM_AGGREGATOR
    )
    return totals.withColumns({name: zeroifnull(name) for name in amounts})


def with_global_preceding_sums(
    table: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Compute `with_preceding_sums` over a whole table, in one window if it is broadcastable."""
    df = measured(table).withColumns(amounts)
    if is_broadcastable(df):
        totals = _aggregate_preceding_in_blocks(
            df, [], [], order_by, list(amounts), _SUM_AGGREGATOR
        )
    else:
        with_constant_key = df.withColumn("_all", lit(0))
        totals = _aggregate_preceding_by_key(
            with_constant_key, "_all", order_by, list(amounts), _SUM_AGGREGATOR
        )
    return totals.withColumns({name: zeroifnull(name) for name in amounts}).drop("_all")


def with_preceding_min(
    df: DataFrame, key: str, order_by: Sequence[Column | str], **values: Column
) -> DataFrame:
    """Add the minimum of each value over the preceding rows with the same key, sorted by `order_by`.

    With rows sorted newest first, this finds every row's successor.
    """
    return _aggregate_preceding_by_key(
        df.withColumns(values), key, order_by, list(values), _MIN_AGGREGATOR
    )


def _aggregate_preceding_by_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    columns: list[str],
    aggregator: _Aggregator,
) -> DataFrame:
    """Aggregate preceding rows in one window partition per key, splitting only hot keys into blocks."""
    shards = hot_key_shards(df, [key])
    if shards is None:
        return _aggregate_preceding_in_blocks(
            df, [key], [], order_by, columns, aggregator
        )
    regular_result = _aggregate_preceding_in_blocks(
        df.filter(shards == 1), [key], [], order_by, columns, aggregator
    )
    # Range partition boundaries are nondeterministic, so materialize the block IDs before use.
    range_partitioned = df.filter(shards > 1).repartitionByRange(key, *order_by)
    hot_rows = materialize(range_partitioned.withColumn("_block", spark_partition_id()))
    hot_result = _aggregate_preceding_in_blocks(
        hot_rows, [key], ["_block"], order_by, columns, aggregator
    )
    return regular_result.unionByName(hot_result.drop("_block"))


def _aggregate_preceding_in_blocks(
    df: DataFrame,
    keys: list[str],
    block_cols: list[str],
    order_by: Sequence[Column | str],
    columns: list[str],
    aggregator: _Aggregator,
) -> DataFrame:
    """Replace each of `columns` with its aggregate over the key's preceding rows; null if none.

    `block_cols` are the block ID columns, from coarsest to finest, and increase with `order_by`.
    """
    partition_cols = [*keys, *block_cols]
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_block = df.withColumns(
        {name: aggregator.aggregate(name).over(preceding_window) for name in columns}
    )
    if not block_cols:
        return within_block

    carry_cols = {name: f"_carried{name}" for name in columns}
    block_totals = df.groupBy(*partition_cols).agg(
        *(aggregator.aggregate(c).alias(carry_cols[c]) for c in columns)
    )
    preceding_totals = _aggregate_preceding_in_blocks(
        block_totals,
        keys,
        block_cols[:-1],
        block_cols[-1:],
        list(carry_cols.values()),
        aggregator,
    )
    return (
        join_on(
            within_block, preceding_totals, partition_cols, "left", nulls_match=False
        )
        .withColumns(
            {
                name: aggregator.combine(col(name), col(carry_cols[name]))
                for name in columns
            }
        )
        .drop(*carry_cols.values())
    )
