"""Deduplicate exact substrings across documents, using sharded suffix arrays.

A suffix array only covers its own shard, so identical substrings must first be co-located:

1. Each window of `min_bytes` bytes gets an anchor: the hash of a long, content-defined substring.
   Identical windows have the same anchor, and adjacent windows usually share one.
2. Anchors are counted per shard, then globally. An anchor found in multiple documents gets a route
   (a partition key): the text block where it first occurs. This keeps duplicated text contiguous.
3. Passages with these anchors are shuffled by route. Suffix and longest common prefix (LCP) arrays
   group identical windows, and all occurrences outside the earliest document are marked.
4. Hot anchors get no shared route, to avoid skew. Their passages are searched in bounded chunks,
   and only each chunk's earliest copy of a window is then compared across chunks.

Hashes only determine partitioning; equality is always checked on the actual bytes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from visitlake.llm import batches
from visitlake.llm.batches import to_list_array, find_runs
from visitlake.llm.suffix_array import compute_permuted_lcp, build_suffix_array

_ANCHOR_STATS_SCHEMA = (
    "bucket long, shard long, anchors array<int>, blocks array<int>, weights array<int>, "
    "shared array<boolean>"
)
_ROUTES_SCHEMA = "shard long, anchors array<long>, routes array<long>"
_PASSAGES_SCHEMA = "route long, shard long, doc_id long, start long, text binary"
_MARKS_SCHEMA = (
    "shard long, doc_id long, starts array<long>, length long, contested binary"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

_ROW_BYTES = 32
_BLOCK_BYTES = 1 << 10
_HASH_BATCH_SIZE = 1 << 15
_SEARCH_BATCH_BYTES = 1 << 20
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_HOT_ANCHOR = -1


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 50,
    *,
    shard_bytes: int = 8 << 20,
    crowd: int = 1024
) -> DataFrame:
    """Remove every substring of at least `min_bytes` that also occurs in a document with a lower id.

    Takes doc_id and text. Returns, for every row, doc_id, n_bytes, the maximal `removed` spans as
    offsets into the UTF-8 text, and the `kept` bytes, which may contain partial characters. Matches
    are found in the original input and never span documents; repeats within a document are kept.

    Null text is treated as empty, and a null id as the highest. Rows with the same id are not
    deduplicated against each other. Other columns are ignored, and empty input gives empty output.
    `shard_bytes` and `crowd` (the count above which an anchor is hot) only affect partitioning.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    texts = documents.select(col("doc_id").cast("long"), col("text").cast("binary"))
    total_bytes = (
        texts.agg(F.sum(zeroifnull(octet_length("text")) + _ROW_BYTES)).first()[0] or 0
    )
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = _DedupTasks(
        min_bytes, max(n_partitions, math.ceil(total_bytes / shard_bytes)), crowd
    )

    def group_by_shard() -> GroupedData:
        """Group the texts by shard. All three calls have the same plan, so Spark reuses the shuffle."""
        shard = pmod(xxhash64("doc_id", "text"), lit(tasks.shards))
        return texts.withColumn("shard", shard).groupBy("shard")

    anchor_stats = group_by_shard().applyInArrow(
        lambda shard: tasks.tally(shard), _ANCHOR_STATS_SCHEMA
    )
    routes = anchor_stats.groupBy("bucket").applyInArrow(
        lambda bucket: tasks.route(bucket), _ROUTES_SCHEMA
    )
    passages = (
        group_by_shard()
        .cogroup(routes.groupBy("shard"))
        .applyInArrow(
            lambda shard, shard_routes: tasks.extract(shard, shard_routes),
            _PASSAGES_SCHEMA,
        )
    )
    marks = (
        passages.repartition("route")
        .sortWithinPartitions("route", "shard", "start")
        .mapInArrow(lambda rows: tasks.search(rows), _MARKS_SCHEMA)
    )
    return (
        group_by_shard()
        .cogroup(_resolve_marks(marks).groupBy("shard"))
        .applyInArrow(_remove_marked_spans, _RESULT_SCHEMA)
    )


def _resolve_marks(marks: DataFrame) -> DataFrame:
    """Keep confirmed duplicates, plus `contested` candidates that occur in an earlier document."""
    is_confirmed = col("contested").isNull()
    window_spec = Window.partitionBy(
        "contested", when(is_confirmed, F.hash("shard", "starts"))
    )
    has_earlier_doc = col("doc_id") > F.min("doc_id").over(window_spec)
    flagged = marks.withColumn("repeat", is_confirmed | has_earlier_doc)
    return flagged.filter("repeat").select("shard", "starts", "length")


class _Shard:
    """The concatenated texts of one shard, in an order that is deterministic across task attempts."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["shard"][0].as_py()
        self.doc_ids = rows["doc_id"]
        self.data, self.offsets = batches.utf8_bytes(rows["text"])

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return self.offsets.searchsorted(positions, "right") - 1


@dataclass(frozen=True)
class _DedupTasks:
    """Executor-side deduplication steps. An anchor packs a bucket id (< `shards`) above a 32-bit hash."""

    min_bytes: int
    shards: int
    crowd: int

    def tally(self, rows: pa.Table) -> pa.Table:
        """Compute statistics for each distinct anchor in a shard, as one row of arrays per bucket."""
        shard = _Shard(rows)
        starts, lengths, anchors = self._anchored_stretches(shard)
        row_indices = shard.row_at(starts)
        order = np.argsort(anchors)
        run_starts, _ = find_runs(anchors[order])
        earliest = np.minimum.reduceat(order, run_starts)
        latest = np.maximum.reduceat(order, run_starts)
        weights = np.add.reduceat(lengths[order] // self.min_bytes + 1, run_starts)

        # Sort by text position within each bucket so that the block ids compress well.
        output_order = np.argsort(anchors[earliest] >> 32 << 32 | earliest)
        earliest = earliest[output_order]
        latest = latest[output_order]
        weights = weights[output_order]
        list_offsets, _ = find_runs(anchors[earliest] >> 32)
        return pa.table(
            {
                "bucket": anchors[earliest[list_offsets]] >> 32,
                "shard": np.full(len(list_offsets), shard.number),
                "anchors": to_list_array(
                    list_offsets, anchors[earliest].astype(np.int32)
                ),
                "blocks": to_list_array(
                    list_offsets, (starts[earliest] // _BLOCK_BYTES).astype(np.int32)
                ),
                "weights": to_list_array(list_offsets, weights.astype(np.int32)),
                "shared": to_list_array(
                    list_offsets, row_indices[earliest] != row_indices[latest]
                ),
            }
        )

    def route(self, anchor_stats: pa.Table) -> pa.Table:
        """Assign routes to anchors that occur in multiple documents, grouping the output by shard."""
        shards = _repeat_per_element(anchor_stats, "shard", "anchors")
        hashes = _flatten_lists(anchor_stats["anchors"]).view(np.uint32)
        order = np.argsort(hashes)
        run_starts, counts = find_runs(hashes[order])
        route_keys = np.minimum.reduceat(
            (shards << 32 | _flatten_lists(anchor_stats["blocks"]))[order], run_starts
        )
        route_keys[
            np.add.reduceat(_flatten_lists(anchor_stats["weights"])[order], run_starts)
            > self.crowd
        ] = _HOT_ANCHOR

        routes = np.empty_like(shards)
        is_shared = _flatten_lists(anchor_stats["shared"]).copy()
        routes[order] = np.repeat(route_keys, counts)
        is_shared[order[np.repeat(counts > 1, counts)]] = True
        anchors = anchor_stats["bucket"][0].as_py() << 32 | hashes[is_shared].astype(
            np.int64
        )
        list_offsets, _ = find_runs(shards[is_shared])
        return pa.table(
            {
                "shard": shards[is_shared][list_offsets],
                "anchors": to_list_array(list_offsets, anchors),
                "routes": to_list_array(list_offsets, routes[is_shared]),
            }
        )

    def extract(self, rows: pa.Table, shard_routes: pa.Table) -> pa.Table:
        """Extract each maximal passage whose windows all have the same route."""
        shard = _Shard(rows)
        starts, lengths, anchors = self._anchored_stretches(shard)
        route_indices = (
            pc.index_in(anchors, pa.array(_flatten_lists(shard_routes["anchors"])))
            .fill_null(-1)
            .to_numpy()
        )
        starts = starts[route_indices >= 0]
        lengths = lengths[route_indices >= 0]
        routes = _flatten_lists(shard_routes["routes"])[
            route_indices[route_indices >= 0]
        ]
        chunk_ids = shard.number << 32 | starts // _SEARCH_BATCH_BYTES
        routes = np.where(routes == _HOT_ANCHOR, _HOT_ANCHOR - chunk_ids, routes)

        skipped_bytes = starts - (np.cumsum(lengths) - lengths)
        run_starts, counts = find_runs(routes, skipped_bytes)
        begins = starts[run_starts]
        ends = (starts + lengths)[run_starts + counts - 1] + self.min_bytes - 1
        doc_ids = shard.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        texts = [shard.data[begin:end].tobytes() for begin, end in zip(begins, ends)]
        return pa.table(
            {
                "route": routes[run_starts],
                "shard": np.full(len(run_starts), shard.number),
                "doc_id": doc_ids[shard.row_at(begins)],
                "start": begins,
                "text": pa.array(texts, pa.binary()),
            }
        )

    def search(self, passages: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Mark duplicate spans in the passages, which must be sorted by route."""
        for batch in _batch_by_route(passages):
            yield from self._marks(batch)

    def _marks(self, passages: pa.Table) -> Iterator[pa.RecordBatch]:
        data, offsets = batches.utf8_bytes(passages["text"])
        shards = passages["shard"].to_numpy()
        doc_ids = passages["doc_id"].to_numpy()
        shard_offset_deltas = passages["start"].to_numpy() - offsets[:-1]
        passage_ids = batches.offsets_to_segment_ids(offsets)

        def build_marks(
            positions, list_offsets, lengths, candidate_bytes
        ) -> pa.RecordBatch:
            return pa.record_batch(
                {
                    "shard": shards[passage_ids[positions[list_offsets]]],
                    "doc_id": doc_ids[passage_ids[positions[list_offsets]]],
                    "starts": to_list_array(
                        list_offsets,
                        positions + shard_offset_deltas[passage_ids[positions]],
                    ),
                    "length": lengths,
                    "contested": pa.array(candidate_bytes, pa.binary()),
                }
            )

        suffixes = build_suffix_array(data)
        is_group_start = compute_permuted_lcp(data, suffixes)[suffixes] < self.min_bytes
        is_window_start = _window_start_mask(offsets, self.min_bytes)[suffixes]
        windows = suffixes[is_window_start]
        group_ids = np.cumsum(is_group_start, dtype=np.int32)[is_window_start]
        window_doc_ids = doc_ids[passage_ids[windows]]
        run_starts, counts = find_runs(group_ids)
        has_earlier_doc = window_doc_ids > np.repeat(
            np.minimum.reduceat(window_doc_ids, run_starts), counts
        )

        is_duplicate = np.zeros(len(data), bool)
        is_duplicate[windows[has_earlier_doc]] = True
        starts, lengths = find_runs(is_duplicate)
        starts, lengths = (
            starts[is_duplicate[starts]],
            lengths[is_duplicate[starts]] + self.min_bytes - 1,
        )
        yield build_marks(starts, np.arange(len(starts)), lengths, [None] * len(starts))

        is_candidate = (
            ~has_earlier_doc
            & (passages["route"].to_numpy() <= _HOT_ANCHOR)[passage_ids[windows]]
        )
        starts = windows[is_candidate]
        list_offsets, _ = find_runs(
            group_ids[is_candidate], shards[passage_ids[starts]]
        )
        window_bytes = [
            data[start : start + self.min_bytes].tobytes()
            for start in starts[list_offsets]
        ]
        yield build_marks(
            starts,
            list_offsets,
            np.full(len(list_offsets), self.min_bytes),
            window_bytes,
        )

    def _anchored_stretches(self, shard: _Shard) -> np.ndarray:
        """Return the start, window count and anchor of each run of windows that share an anchor."""
        is_window_start = _window_start_mask(shard.offsets, self.min_bytes)
        runs = [np.empty((3, 0), np.int64)]
        for batch_start in range(
            0, len(shard.data) - self.min_bytes + 1, _HASH_BATCH_SIZE
        ):
            text = shard.data[
                batch_start : batch_start + _HASH_BATCH_SIZE + self.min_bytes - 1
            ]
            minimizer_starts, length = _select_minimizer_substrings(
                text, self.min_bytes
            )
            is_valid = is_window_start[
                batch_start : batch_start + len(minimizer_starts)
            ]
            starts, lengths = find_runs(minimizer_starts, is_valid)
            hashes = batches.mix64(
                _hash_substrings(text, length, starts=minimizer_starts[starts])
            )
            run_starts, _ = find_runs(hashes, is_valid[starts])
            anchors = (hashes[run_starts] % np.uint64(self.shards << 32)).astype(
                np.int64
            )
            starts = starts[run_starts]
            lengths = np.add.reduceat(lengths, run_starts)
            runs.append(
                np.stack([batch_start + starts, lengths, anchors])[:, is_valid[starts]]
            )
        return np.concatenate(runs, axis=1)


def _select_minimizer_substrings(
    data: np.ndarray, width: int
) -> tuple[np.ndarray, int]:
    """Return the minimizer start for each window of `width` bytes, and the minimizer length.

    The minimizer starts at the position of the window's smallest short-substring hash, modulo the
    candidate count. This changes less often than a standard minimizer (Groot Koerkamp and Pibiri, 2024).
    """
    n_candidates = max(2 * width // 5, 1)
    min_hashes = _hash_substrings(data, width - 2 * n_candidates + 1) & ~_POSITION_MASK
    min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
    n_covered = 1
    while n_covered < 2 * n_candidates:
        shift = min(n_covered, 2 * n_candidates - n_covered)
        min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
        n_covered += shift
    positions = min_hashes.astype(np.int32)
    needs_wrap = positions >= np.arange(
        n_candidates, n_candidates + len(positions), dtype=np.int32
    )
    return positions - np.int32(n_candidates) * needs_wrap, width - n_candidates + 1


def _hash_substrings(
    data: np.ndarray, length: int, starts: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Hash the substrings of `length` bytes at `starts`, or at every position by default."""
    words = batches.sliding_uint64_view(data)
    count = len(data) - length + 1
    hashes = np.uint64(0)
    for shift in [*range(0, length - 8, 8), max(length - 8, 0)]:
        word = words[shift : shift + count][starts] << np.uint64(8 * max(8 - length, 0))
        hashes = (word ^ (word >> np.uint64(29)) ^ hashes) * batches.GOLDEN_RATIO_64
    return hashes


def _window_start_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the positions that have at least `width` bytes left in their text."""
    sizes = np.diff(offsets)
    tail_lengths = np.minimum(sizes, width - 1)
    run_lengths = np.stack([sizes - tail_lengths, tail_lengths], 1).ravel()
    return np.repeat(np.tile([True, False], len(sizes)), run_lengths)


def _batch_by_route(passages: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted passages into tables of about `_SEARCH_BATCH_BYTES`, without splitting a route."""
    buffered, buffered_bytes, last_route = [], 0, None
    for batch in passages:
        routes, offset = batch["route"].to_numpy(), 0
        run_starts, _ = find_runs(routes)
        run_sizes = np.add.reduceat(
            pc.binary_length(batch["text"]).to_numpy(), run_starts
        )
        for run_start, run_size in zip(run_starts.tolist(), run_sizes.tolist()):
            if (
                buffered_bytes >= _SEARCH_BATCH_BYTES
                and routes[run_start] != last_route
            ):
                yield pa.Table.from_batches([*buffered, batch[offset:run_start]])
                buffered = []
                buffered_bytes = 0
                offset = run_start
            buffered_bytes = buffered_bytes + run_size
            last_route = routes[run_start]
        buffered.append(batch[offset:])
    if buffered_bytes:
        yield pa.Table.from_batches(buffered)


def _remove_marked_spans(rows: pa.Table, marks: pa.Table) -> pa.Table:
    """Merge a shard's marks into maximal spans and remove those spans from its documents."""
    shard = _Shard(rows)
    starts = _flatten_lists(marks["starts"])
    order = np.argsort(starts)
    ends = np.maximum.accumulate(
        (starts + _repeat_per_element(marks, "length", "starts"))[order]
    )
    starts = starts[order]
    run_starts, counts = find_runs(
        np.cumsum(starts > np.roll(ends, 1)), shard.row_at(starts)
    )
    starts = starts[run_starts]
    ends = ends[run_starts + counts - 1]

    boundaries = np.concatenate(
        [[0], np.stack([starts, ends], 1).ravel(), [len(shard.data)]]
    )
    kept_bytes = shard.data[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    span_offsets = starts.searchsorted(shard.offsets)
    kept_offsets = shard.offsets - np.append(0, np.cumsum(ends - starts))[span_offsets]
    buffers = [
        None,
        pa.py_buffer(kept_offsets.astype(np.int32)),
        pa.py_buffer(kept_bytes),
    ]
    doc_starts = shard.offsets[shard.row_at(starts)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": shard.doc_ids,
            "n_bytes": np.diff(shard.offsets),
            "removed": to_list_array(span_offsets[:-1], spans),
            "kept": pa.Array.from_buffers(pa.binary(), len(shard.doc_ids), buffers),
        }
    )


def _flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _repeat_per_element(rows: pa.Table, column: str, list_column: str) -> np.ndarray:
    """Repeat each value of `column` once per element of the row's `list_column`."""
    return np.repeat(
        rows[column].to_numpy(), pc.list_value_length(rows[list_column]).to_numpy()
    )
