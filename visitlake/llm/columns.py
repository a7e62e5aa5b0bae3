"""Column expressions shared by the text operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    element_at,
    flatten,
    get,
    least,
    length,
    lit,
    lower,
    octet_length,
    sequence,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

CombineFn = Callable[[Column, Column], Column]

_BLOCK_SIZE = 256


def row_key(*content_cols: str) -> Column:
    """Build a composite key from doc_id and a hash of `content_cols`.

    The key is never null and distinguishes different documents with duplicate or null ids.
    """
    return struct(col("doc_id"), xxhash64(*content_cols).alias("content_hash"))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, using the much faster lower() when the text is pure ASCII."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once, even inside a lambda."""
    return transform(array(value), lambda bound_value: func(bound_value))[0]


def slice_with_null_padding(values: Column, start: Column, stop: Column) -> Column:
    """Return values[start:stop] (zero-based), with null for out-of-bounds indices.

    Inside a lambda, slice() copies the whole array on every call. This reads only what it returns.
    """
    sliced = transform(sequence(start, stop - 1), lambda index: get(values, index))
    return when(start < stop, sliced).otherwise(array())


def running(values: Column, combine: CombineFn) -> Column:
    """Compute a prefix scan over n integers, returning n + 1 accumulator states starting with 0.

    Appending to an array copies it, so the scan runs within blocks and then over the block results.
    """

    def scan_blocks(bound_values: Column) -> Column:
        size = F.size(bound_values)
        blocks = transform(
            sequence(lit(0), size, lit(_BLOCK_SIZE)),
            lambda start: _scan_states(
                slice_with_null_padding(
                    bound_values, start, least(start + _BLOCK_SIZE, size)
                ),
                combine,
            ),
        )
        return let(blocks, merge_blocks)

    def merge_blocks(blocks: Column) -> Column:
        prefixes = _scan_states(
            transform(blocks, lambda block: element_at(block, -1)), combine
        )
        return flatten(
            zip_with(blocks, F.slice(prefixes, 1, F.size(blocks)), apply_prefix)
        )

    def apply_prefix(block: Column, prefix: Column) -> Column:
        return transform(
            F.slice(block, 1, _BLOCK_SIZE), lambda state: combine(prefix, state)
        )

    return let(values, scan_blocks)


def _scan_states(values: Column, combine: CombineFn) -> Column:
    return aggregate(
        values,
        array(lit(0)).cast("array<int>"),
        lambda states, value: array_append(
            states, combine(element_at(states, -1), value)
        ),
    )
