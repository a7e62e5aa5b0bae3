"""NumPy helpers for processing Arrow batches of text inside a Spark task."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Texts are processed in slices of about this size to bound each task's working memory.
SLICE_BYTES = 2 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. Text i has the tokens vocabulary[ids[offsets[i]:offsets[i + 1]]]."""

    ids: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray


def split_words(texts: pa.Array, *, lower: bool) -> TokenizedTexts:
    """Tokenize on ASCII whitespace, lowercasing A-Z first if `lower` is set. Null has no tokens."""
    texts = texts.fill_null("")
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    encoded = tokens.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy()
    empty_indices = np.flatnonzero(ids == pc.index(encoded.dictionary, "").as_py())
    return TokenizedTexts(
        np.delete(ids, empty_indices),
        encoded.dictionary,
        offsets - empty_indices.searchsorted(offsets),
    )


def utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and boundary offsets. Null is treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(binary, pa.ChunkedArray):
        binary = binary.combine_chunks()
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_batch_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of a batch of about `target_bytes` each, without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    for start, count in zip(*find_runs(end_offsets // target_bytes)):
        yield slice(int(start), int(start + count))


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    size = len(columns[0])
    is_boundary = np.zeros(size + 1, bool)
    is_boundary[0] = is_boundary[size] = True
    for column in columns:
        is_boundary[1:size] |= column[1:] != column[:-1]
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate arange(start, start + length) for each (start, length) pair."""
    shifts = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return shifts + np.arange(len(shifts))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment boundaries in `offsets`."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def totals(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment defined by `offsets`. The last offset must be len(values)."""
    nonempty_segments = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    sums[nonempty_segments] = np.add.reduceat(
        values, offsets[nonempty_segments], dtype=sums.dtype
    )
    return sums


def to_list_array(starts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from flat values and the start offset of each list."""
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """View the 8 bytes at each offset, including len(data), as a zero-padded little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to uniformly distributed 64-bit hashes using SplitMix64."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _SPLITMIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive 64-bit hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def sum_partition_vectors(
    df: DataFrame,
    compute_vector: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Compute a vector of length `size` for each partition and return their element-wise sum.

    The sum is a Spark aggregation, so the driver collects one vector regardless of partition count.
    """

    def emit_nonzero_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = compute_vector(batches).astype(np.float64)
        indices = np.flatnonzero(vector)
        yield pa.record_batch({"slot": indices, "value": vector[indices]})

    entries_df = df.mapInArrow(emit_nonzero_entries, "slot long, value double")
    sums = entries_df.groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["slot"].to_numpy()] = sums["value"].to_numpy()
    return total
