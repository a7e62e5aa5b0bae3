"""Build a single capture index across web archives, sorted by URL and timestamp.

Each archive's captures are sorted locally and materialized as sorted runs. The runs are then
range-partitioned by key, and each task does a k-way merge of its run segments using a loser tree
(Knuth, The Art of Computer Programming, volume 3, section 5.4.1).
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    rpad,
    sort_array,
    spark_partition_id,
    split,
)

from visitlake.llm import batches
from visitlake.llm.columns import ascii_lower
from visitlake.llm.warc import read_archives
from visitlake.operators.skew import skew_aware_join
from visitlake.scratch import materialize

# The tie-breakers after timestamp give a total order, so one URL's captures can span partitions.
_SORT_COLUMNS = ("url_key", "timestamp", "page_order", "archive", "offset")


def url_key(url: Column) -> Column:
    """Build a SURT-style key that sorts a site's pages together, e.g. `org,example)/path?a=1&b=2`.

    Ignores case, scheme, user info, port, a leading `www.`, query parameter order and the fragment.
    Null is treated as an empty URL.
    """
    pattern = (
        r"^(?:[^:/?#]*://)?(?:[^/?#]*@)?(?:www\.)?([^/?#:]*)[^/?#]*/?([^?#]*)\??([^#]*)"
    )
    lowercase_url = ascii_lower(coalesce(url, lit("")))
    host, path, query = (
        regexp_extract(lowercase_url, pattern, group) for group in (1, 2, 3)
    )
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    reversed_host = array_join(reverse(split(host, r"\.")), ",")
    return concat_ws(
        "?", concat(reversed_host, lit(")/"), path), nullif(sorted_query, lit(""))
    )


def index_captures(
    archives: DataFrame, *, captures_per_task: int = 250_000
) -> DataFrame:
    """Index the files listed in the `archive` column by URL key, then timestamp.

    Returns the columns of `read_archives` except payload, plus url_key, a 14-digit timestamp and
    `position`, the capture's zero-based position in the global index. Ties are broken by page_id,
    nulls last. Each task merges about `captures_per_task` rows, even if most belong to one URL.

    Duplicate archive paths are read once. Empty input returns no rows.
    """
    sort_keys = {
        "url_key": url_key(col("url")),
        "timestamp": rpad(
            regexp_replace(coalesce("date", lit("")), r"\D", ""), 14, "0"
        ),
        "page_order": coalesce("page_id", lit(np.iinfo(np.int64).max)),
    }
    captures = (
        read_archives(archives, payloads=False).drop("payload").withColumns(sort_keys)
    )
    schema_ddl = captures.schema.toDDL()
    runs = materialize(
        captures.mapInArrow(_build_sorted_runs, f"{schema_ddl}, run string, place long")
    )

    shuffle_partitions = int(
        archives.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    merged = materialize(
        runs.repartitionByRange(
            max(shuffle_partitions, math.ceil(runs.count() / captures_per_task)),
            *_SORT_COLUMNS,
        )
        .sortWithinPartitions("run", "place")
        .mapInArrow(_merge_range, f"{schema_ddl}, place long")
        .withColumn("range", spark_partition_id())
    )
    preceding_count = F.sum("count").over(Window.orderBy("range")) - col("count")
    partition_offsets = (
        merged.groupBy("range").count().select("range", preceding_count.alias("before"))
    )
    return (
        skew_aware_join(
            merged, materialize(partition_offsets), "range", "inner", spread_by="place"
        )
        .withColumn("position", col("before") + col("place"))
        .drop("page_order", "range", "place", "before")
    )


def merge_sorted(runs: Sequence[Iterable]) -> Iterator:
    """Merge sorted runs of non-None values using a loser tree, with one comparison per level.

    Each internal node stores the run that lost the comparison there. When the winning run advances,
    its next value is compared only with the losers on the path from its leaf to the root.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)
    losers = [0] * num_runs

    def sorts_before(run: int, other_run: int) -> bool:
        return heads[run] is not None and (
            heads[other_run] is None or heads[run] < heads[other_run]
        )

    def build_subtree(node: int) -> int:
        if node >= num_runs:
            return node - num_runs
        left = build_subtree(2 * node)
        right = build_subtree(2 * node + 1)
        winner, losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )
        return winner

    winner = build_subtree(1)
    while num_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = winner + num_runs
        while node := node // 2:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]


def _build_sorted_runs(captures: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort each batch into a run, identified by the archive and offset of its first input record."""
    for batch in filter(len, captures):
        run_id = f"{batch['archive'][0]}@{batch['offset'][0]}"
        run = batch.sort_by([(key, "ascending") for key in _SORT_COLUMNS])
        run = run.append_column("run", pa.repeat(run_id, len(run)))
        yield run.append_column("place", pa.array(np.arange(len(run))))


def _merge_range(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a partition's run segments and number the rows. Input must be grouped by run."""
    if not (input_batches := list(pieces)):
        return
    captures = pa.Table.from_batches(input_batches)

    def iter_sort_keys(
        start: int, length: int, chunk_size: int = 1024
    ) -> Iterator[tuple]:
        for chunk_start in range(start, start + length, chunk_size):
            chunk = captures.slice(
                chunk_start, min(chunk_size, start + length - chunk_start)
            )
            yield from zip(
                *(chunk[key].to_pylist() for key in _SORT_COLUMNS),
                range(chunk_start, start + length),
            )

    run_indices = pc.dictionary_encode(
        captures["run"].combine_chunks()
    ).indices.to_numpy()
    runs = [
        iter_sort_keys(int(start), int(length))
        for start, length in zip(*batches.find_runs(run_indices))
    ]
    sorted_indices = np.fromiter(
        (key[-1] for key in merge_sorted(runs)), np.int64, len(captures)
    )
    merged = captures.drop_columns(["run", "place"]).take(sorted_indices)
    yield from merged.append_column(
        "place", pa.array(np.arange(len(merged)))
    ).to_batches()
