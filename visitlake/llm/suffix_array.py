"""Build the suffix array and permuted longest common prefix (PLCP) array of a single shard.

Suffixes are sorted with SA-IS induced sorting (Nong, Zhang and Chan, 2009). The PLCP array is
derived from the irreducible LCP values alone (Karkkainen, Manzini and Puglisi, 2009).
"""

import numpy as np

from visitlake.llm.batches import sliding_uint64_view, concat_ranges, find_runs

_EMPTY = -1

# Slots per vectorized induction step. Below the minimum, a plain loop is faster than NumPy.
_MIN_STEP, _MAX_STEP = 96, 1 << 15


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order."""
    with_sentinel = np.append(data.astype(np.uint16) + 1, np.uint16(0))
    return _sort_suffixes(with_sentinel)[1:]


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's LCP length with its predecessor in `suffix_array`.

    If both suffixes are preceded by the same byte, the LCP is that of the previous position minus
    one. Only the remaining (irreducible) positions need to be compared.
    """
    size = len(data)
    previous = np.full(size, size, np.int32)
    previous[suffix_array[1:]] = suffix_array[:-1]
    is_irreducible = np.ones(size, bool)
    is_irreducible[1:] = (previous[1:] == 0) | (data[:-1] != data[previous[1:] - 1])
    starts = np.flatnonzero(is_irreducible)
    match_ends = np.zeros(size, np.int32)
    match_ends[starts] = starts + _match_lengths(data, starts, previous[starts])
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a text that ends with a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_starts = np.flatnonzero(is_lms)

    substring_order = _induced_sort(text, is_s_type, lms_starts)
    sorted_lms = substring_order[is_lms[substring_order]]
    ranks = _rank_lms_substrings(
        text, lms_starts, (np.cumsum(is_lms, dtype=np.int32) - 1)[sorted_lms]
    )
    if ranks.max() + 1 < len(lms_starts):
        sorted_lms = lms_starts[_sort_suffixes(ranks)]
    return _induced_sort(text, is_s_type, sorted_lms)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next suffix). The last is S-type."""
    starts, lengths = find_runs(text)
    symbols = text[starts]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], True), lengths)


def _rank_lms_substrings(
    text: np.ndarray, lms_starts: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Rank the substrings between consecutive `lms_starts`, given their sorted `order`."""
    sorted_starts = lms_starts[order]
    lengths = (np.diff(lms_starts, append=lms_starts[-1]) + 1)[order]
    symbols = text[concat_ranges(sorted_starts, lengths)]
    mismatch = symbols != symbols[np.arange(len(symbols)) - np.repeat(lengths, lengths)]
    has_mismatch = np.logical_or.reduceat(mismatch, np.cumsum(lengths) - lengths)
    ranks = np.zeros(len(lms_starts), np.int32)
    ranks[order[1:]] = np.cumsum(has_mismatch[1:] | (lengths[1:] != lengths[:-1]))
    return ranks


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_starts: np.ndarray
) -> np.ndarray:
    """Induce L-type suffixes from the leftmost S-type (LMS) ones, then S-type from L-type.

    Each symbol has a bucket of slots, with its L-type suffixes before its S-type suffixes.
    """
    sub_bucket_sizes = np.bincount(
        2 * text.astype(np.int32) + is_s_type, minlength=2 * int(text.max()) + 2
    )
    is_s_slot = np.repeat(np.arange(len(sub_bucket_sizes)) % 2 == 1, sub_bucket_sizes)
    ends = np.cumsum(sub_bucket_sizes)
    heads = ends - sub_bucket_sizes

    # Suffix 0 has no predecessor to induce, so it is a safe placeholder for unused slots.
    slots = np.where(is_s_slot, np.int32(0), np.int32(_EMPTY))
    _append(slots, heads[1::2].copy(), text[lms_starts], lms_starts)
    _run_induction_pass(slots, heads[::2].copy(), np.roll(text * ~is_s_type, 1))

    slots[1:][is_s_slot[1:]] = _EMPTY
    reversed_slots = slots[::-1].copy()
    _run_induction_pass(
        reversed_slots, len(text) - ends[1::2], np.roll(text * is_s_type, 1)
    )
    return reversed_slots[::-1].copy()


def _run_induction_pass(
    slots: np.ndarray, heads: np.ndarray, predecessor_buckets: np.ndarray
) -> None:
    """Scan the slots, inserting each suffix's predecessor at the head of its bucket.

    Bucket 0 means that the predecessor is not induced in this pass. The slots up to the next empty
    one are independent of each other, so they are processed as one batch.
    """
    slots_view, heads_view, buckets_view = map(
        memoryview, (slots, heads, predecessor_buckets)
    )
    position, batch_size = 0, _MIN_STEP
    while position < len(slots):
        lookahead = slots[position : position + min(8 * batch_size, _MAX_STEP)]
        min_index = int(lookahead.argmin())
        batch_size = min_index if lookahead[min_index] == _EMPTY else len(lookahead)
        if batch_size >= _MIN_STEP:
            buckets = predecessor_buckets.take(lookahead[:batch_size])
            induced = np.flatnonzero(buckets != 0)
            _append(slots, heads, buckets[induced], lookahead[induced] - 1)
        else:
            batch_size = _MIN_STEP
            for suffix in slots_view[position : position + batch_size]:
                if bucket := buckets_view[suffix]:
                    slots_view[heads_view[bucket]] = suffix - 1
                    heads_view[bucket] += 1
        position += batch_size


def _append(
    slots: np.ndarray, heads: np.ndarray, buckets: np.ndarray, suffixes: np.ndarray
) -> None:
    """Insert suffixes at their bucket heads, preserving input order, and advance the heads."""
    sort_keys = np.sort(buckets.astype(np.int64) << 32 | np.arange(len(buckets)))
    buckets = sort_keys >> 32
    run_starts, counts = find_runs(buckets)
    unique_buckets = buckets[run_starts]
    slots[concat_ranges(heads[unique_buckets], counts)] = suffixes[
        sort_keys & 0xFFFFFFFF
    ]
    heads[unique_buckets] += counts


def _match_lengths(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCP length for each pair of offsets, widening the stride as pairs finish."""
    words = sliding_uint64_view(data)
    max_lengths = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active = np.flatnonzero(max_lengths)
    while len(active):
        word_offsets = 8 * np.arange(max(1, _MAX_STEP // len(active)))
        offsets = lengths[active, None] + word_offsets
        left_pos, right_pos = (
            np.minimum(starts[active, None] + offsets, len(data))
            for starts in (left, right)
        )
        diff_bits = words[left_pos] ^ words[right_pos]
        # Count trailing zero bits (64 if the words are equal) and convert to bytes.
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
        increments = np.where(
            equal_bytes < 8, word_offsets + equal_bytes, 8 * len(word_offsets)
        ).min(axis=1)
        lengths[active] += increments
        active = active[increments == 8 * len(word_offsets)]
        active = active[lengths[active] < max_lengths[active]]
    return np.minimum(lengths, max_lengths)
