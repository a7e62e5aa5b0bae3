"""Column functions for HyperMinHash sketches of word shingles (Yu and Weber, 2017).

The leading bits of a shingle's hash select one of 128 buckets. Each bucket's register encodes its
minimum hash in 16 bits: the number of leading zeros plus one, then the 10 bits after the first set
bit. An empty bucket's register is 0.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from visitlake.llm import batches

BUCKET_BITS = 7
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

# Number of hash bits that a double can represent exactly.
_PRECISION = 53


def sketch(text: Column, shingle_words: int) -> Column:
    """Sketch a text's shingle set as a struct of n_shingles, a 128-bit digest and registers."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        parts = [
            _build_sketches(texts[part], shingle_words)
            for part in batches.iter_batch_slices(texts)
        ]
        return pa.concat_arrays(parts)

    return arrow_udf(sketch_batch, "n_shingles long, digest binary, registers binary")(
        text
    )


def compute_band_keys(registers: Column, band_width: int) -> Column:
    """Hash each band of `band_width` registers in a non-empty sketch into an LSH key."""

    def hash_bands(sketches: pa.Array) -> pa.Array:
        densified = _densify(_unpack_registers(sketches)) * BUCKETS + np.arange(BUCKETS)
        bands = np.add.reduceat(
            batches.mix64(densified), np.arange(0, BUCKETS, band_width), axis=1
        )
        starts = np.arange(0, bands.size, bands.shape[1])
        return batches.to_list_array(starts, bands.ravel().view(np.int64))

    return arrow_udf(hash_bands, "array<long>")(registers)


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity from two non-empty (n_shingles, registers) sketches."""

    def estimate_batch(lhs: pa.Array, rhs: pa.Array) -> pa.Array:
        left_regs = _unpack_registers(lhs.field("registers"))
        right_regs = _unpack_registers(rhs.field("registers"))
        matches = ((left_regs == right_regs) & (left_regs != 0)).sum(axis=1)
        collisions = _expected_collisions(
            *(side.field("n_shingles").to_numpy() for side in (lhs, rhs))
        )
        return pa.array(
            (matches - collisions) / ((left_regs | right_regs) != 0).sum(axis=1)
        )

    return arrow_udf(estimate_batch, "double")(left, right)


def hash_shingles(text: Column, shingle_words: int) -> Column:
    """Return an array of the 64-bit hashes of a text's distinct shingles."""

    def hash_batch(texts: pa.Array) -> pa.Array:
        sets = (
            _build_shingle_sets(texts[part], shingle_words)
            for part in batches.iter_batch_slices(texts)
        )
        return pa.concat_arrays(
            [
                batches.to_list_array(offsets[:-1], hashes.view(np.int64))
                for hashes, offsets in sets
            ]
        )

    return arrow_udf(hash_batch, "array<long>")(text)


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    ids, vocabulary, offsets = batches.split_words(texts, lower=True)
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

    # Zero-pad each text so that one with fewer than `shingle_words` words still yields a shingle.
    sizes = np.diff(offsets)
    starts = offsets[:-1] + shingle_words * np.arange(len(texts))
    padded = np.zeros(len(ids) + shingle_words * len(texts), np.uint64)
    padded[batches.concat_ranges(starts, sizes)] = word_hashes[ids]
    counts = np.maximum(sizes - shingle_words + 1, sizes > 0)
    hashes = batches.hash_windows(padded, shingle_words)[
        batches.concat_ranges(starts, counts)
    ]

    bounds = np.append(0, np.cumsum(counts))
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[start:end].sort()
    distinct_idx, _ = batches.find_runs(hashes, batches.offsets_to_segment_ids(bounds))
    return hashes[distinct_idx], distinct_idx.searchsorted(bounds)


def _build_sketches(texts: pa.Array, shingle_words: int) -> pa.StructArray:
    hashes, offsets = _build_shingle_sets(texts, shingle_words)
    rows = batches.offsets_to_segment_ids(offsets)
    buckets = hashes >> np.uint64(64 - BUCKET_BITS)
    min_idx, _ = batches.find_runs(rows, buckets)
    remaining_bits = (
        hashes[min_idx] << np.uint64(BUCKET_BITS) >> np.uint64(64 - _PRECISION)
    )
    fraction, exponent = np.frexp(np.maximum(remaining_bits, 1))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros((len(texts), BUCKETS), "<u2")
    registers[rows[min_idx], buckets[min_idx]] = (
        _PRECISION - exponent + 1
    ) << MANTISSA_BITS | mantissa

    digests = [
        xxhash.xxh3_128_digest(text_hashes)
        for text_hashes in np.split(hashes, offsets[1:-1])
    ]
    return pa.StructArray.from_arrays(
        [np.diff(offsets), digests, [row.tobytes() for row in registers]],
        ["n_shingles", "digest", "registers"],
    )


def _unpack_registers(sketches: pa.Array) -> np.ndarray:
    return batches.utf8_bytes(sketches)[0].view("<u2").reshape(-1, BUCKETS)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its fixed probe sequence.

    Without densification, all short texts would collide on their empty bands. Each returned value
    encodes both the register and its source bucket.
    """
    probe_hashes = batches.mix64(np.arange(BUCKETS * BUCKETS)).reshape(BUCKETS, BUCKETS)
    tagged = registers.astype(np.int64) * BUCKETS + np.arange(BUCKETS)
    rows, buckets = np.nonzero(registers == 0)
    for probes in np.argsort(probe_hashes, axis=0):
        found = registers[rows, probes[buckets]] != 0
        tagged[rows[found], buckets[found]] = tagged[
            rows[found], probes[buckets[found]]
        ]
        rows, buckets = rows[~found], buckets[~found]
    return tagged


def _expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes.

    A bucket's minimum hash is approximately exponentially distributed. Two minima collide when they
    fall in the same quantization interval, and the intervals halve in width with each leading zero.
    """
    left = left_sizes / BUCKETS
    right = right_sizes / BUCKETS
    lower_bounds = 0.5 ** np.arange(1, _PRECISION + 1)
    tail_probs = np.exp(-np.outer(left + right, lower_bounds))
    per_bucket = (
        (tail_probs - tail_probs**2) @ lower_bounds * left * right / (left + right)
    )
    return BUCKETS * per_bucket / (1 << MANTISSA_BITS)
