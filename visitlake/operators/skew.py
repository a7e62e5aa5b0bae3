"""Skew-aware joins that keep partitions balanced when one key dominates a table.

A walk-in service, the key for unnamed patients or a visit duplicated a million times can each make
up a third of a table. Adaptive query execution only splits a skewed join when both sides come
directly from a shuffle, which a freshly aggregated side does not, so hot keys are handled here.
"""

import math
import operator
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from visitlake.functions.codes import translate
from visitlake.operators.frames import with_columns_evaluated_once, union_all
from visitlake.scratch import materialize

# A key with fewer rows than this is never worth salting, regardless of its share of the table.
MIN_HOT_ROWS_SETTING = "spark.visitlake.hotKey.minRows"
DEFAULT_MIN_HOT_ROWS = 10_000

_BUCKETS_PER_TASK = 16
_SHARDS_PER_FAIR_SHARE = 4
_MAX_BLOOM_FILTER_WORDS = 1 << 20


def is_broadcastable(df: DataFrame) -> bool:
    """Check a table's size against spark.sql.autoBroadcastJoinThreshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def measured(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that looks too large to broadcast, to get accurate size statistics.

    Spark estimates a filtered or aggregated table to be about as large as its input. It would
    shuffle the other side of a join before finding out that there were only a few rows to look up.
    """
    return df if is_broadcastable(df) else materialize(df)


def apply_bloom_filter(rows: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Filter out nearly all `rows` with no match on the `lookup_keys` columns, without shuffling them.

    Matching is null-safe and has no false negatives. Use it before a join that would shuffle a long
    history to find a few rows. Broadcastable keys are matched exactly. Larger key sets use a Bloom
    filter of at most 8 MB, so many millions of keys only raise the false positive rate.
    """
    return split_by_bloom_filter(rows, measured(lookup_keys.distinct()))[0]


def split_by_bloom_filter(
    rows: DataFrame, lookup_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those `apply_bloom_filter` keeps for a `measured` key table, and the rest."""
    if is_broadcastable(lookup_keys):
        join_lookup = partial(
            join_on, rows, lookup_keys, lookup_keys.columns, nulls_match=True
        )
        return join_lookup("left_semi"), join_lookup("left_anti")
    may_match = build_bloom_predicate(lookup_keys)
    return rows.filter(may_match), rows.filter(~may_match)


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str], *other_tables: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be duplicated in `rows` or `other_tables`, and the rest.

    Only a hash of each key is shuffled, so unique rows are identified without shuffling them. Hash
    collisions count as candidates, as do all rows if `rows` is small enough to broadcast.
    """
    if is_broadcastable(rows):
        return rows, rows.limit(0)
    key_hash = xxhash64(*keys)
    hashes = union_all(
        table.select(key_hash.alias("_digest")) for table in (rows, *other_tables)
    )
    duplicate_hashes = (
        hashes.groupBy("_digest").count().filter(col("count") > 1).drop("count")
    )
    candidates, unique = split_by_bloom_filter(
        with_columns_evaluated_once(rows, _digest=key_hash),
        materialize(duplicate_hashes),
    )
    return candidates.drop("_digest"), unique.drop("_digest")


def build_bloom_predicate(lookup_keys: DataFrame) -> Column:
    """Build a Bloom filter predicate on the `lookup_keys` columns: true for all its rows, never null."""
    num_words = min(lookup_keys.count() + 1, _MAX_BLOOM_FILTER_WORDS)
    key_hash = xxhash64(*lookup_keys.columns)
    word_index = (shiftrightunsigned(key_hash, 36) % num_words).cast("int")
    one = lit(1).cast("bigint")
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in range(0, 36, 6)
    )
    mask = lit(0)
    for position in bit_positions:
        mask = mask.bitwiseOR(call_function("shiftleft", one, position))
    zero_words = lookup_keys.sparkSession.range(num_words).select("id", lit(0))
    bitmap = (
        lookup_keys.select(word_index.alias("word"), mask.alias("bits"))
        .union(zero_words)
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .agg(sort_array(collect_list(struct("word", "bits")))["bits"])
    )
    return get(bitmap.scalar(), word_index).bitwiseAND(mask) == mask


def hot_key_shards(
    rows: DataFrame, keys: Sequence[str], counted_in: str | None = None
) -> Column | None:
    """Detect hot keys, which have more rows than the average shuffle partition.

    Returns an expression over `keys` for the number of shards to split each key into (1 for an
    ordinary key), or None if no key is hot. Keys are counted by hash bucket, so the scan reads
    only the key columns, and shuffles and collects 16 counters per shuffle partition. If `rows` is
    pre-aggregated, `counted_in` names its count column.
    """
    conf = rows.sparkSession.conf
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    min_rows = int(conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))
    bucket = pmod(xxhash64(*keys), lit(num_partitions * _BUCKETS_PER_TASK)).cast("int")

    bucket_sizes = dict(rows.groupBy(bucket).agg(F.sum(counted_in or lit(1))).collect())
    avg_partition_rows = sum(bucket_sizes.values()) / num_partitions
    hot_bucket_shards = {
        index: math.ceil(size / avg_partition_rows * _SHARDS_PER_FAIR_SHARE)
        for index, size in bucket_sizes.items()
        if size > max(avg_partition_rows, min_rows)
    }
    return (
        coalesce(translate(bucket, hot_bucket_shards), lit(1))
        if hot_bucket_shards
        else None
    )


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: Column | str,
    nulls_match: bool = False,
    counted_in: str | None = None,
) -> DataFrame:
    """Join `rows` to a `lookup` table with few rows per key, regardless of their size or skew.

    A broadcastable lookup table is left for Spark to broadcast. A larger one is joined with
    `salted_join`. `how` is inner, left, left_semi or left_anti. If a column of `lookup` holds the
    row count for each key, passing its name as `counted_in` avoids an extra scan of `rows`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    count_source = lookup if counted_in else rows
    num_shards = (
        None
        if is_broadcastable(lookup)
        else hot_key_shards(count_source, keys, counted_in)
    )
    return salted_join(
        rows,
        lookup,
        keys,
        how,
        num_shards,
        spread_by=spread_by,
        nulls_match=nulls_match,
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    num_shards: Column | None,
    *,
    spread_by: Column | str,
    nulls_match: bool,
) -> DataFrame:
    """Join with each hot key salted across the number of shards given by `hot_key_shards`.

    The salt is a hash of `spread_by`, a column that distinguishes the rows, so it is deterministic
    across task retries. Only the lookup rows of hot keys are replicated.
    """
    if num_shards is None:
        return join_on(rows, lookup, keys, how, nulls_match=nulls_match)
    salted = rows.withColumn(
        "_shard", pmod(xxhash64(spread_by), num_shards).cast("int")
    )
    replicated = lookup.withColumn("_shard", explode(sequence(lit(0), num_shards - 1)))
    return join_on(
        salted, replicated, [*keys, "_shard"], how, nulls_match=nulls_match
    ).drop("_shard")


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool,
) -> DataFrame:
    """Equi-join on same-named columns, keeping the left side's join keys and column order."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = (
        (
            col(key).eqNullSafe(col(right_key))
            if nulls_match
            else col(key) == col(right_key)
        )
        for key, right_key in right_keys.items()
    )
    joined = left.join(
        right.withColumnsRenamed(right_keys), reduce(operator.and_, conditions), how
    )
    return joined.drop(*right_keys.values())
